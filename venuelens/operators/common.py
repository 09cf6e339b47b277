"""Helpers shared by the operators: column checks and output typing."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def require_columns(df: DataFrame, required: Iterable[str], what: str = "input") -> None:
    """Raise ValueError naming every required column the DataFrame lacks.

    Runs while the plan is built, before any row is read.
    """
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"{what} is missing required columns: {', '.join(missing)}")


def is_string_column(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, T.StringType)


def as_double(df: DataFrame, *names: str) -> DataFrame:
    """Cast exact decimal sums to double for output, keeping column order."""
    return df.withColumns({n: F.col(n).cast("double") for n in names})


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename the columns named in ``mapping`` that are present; others stay unchanged."""
    return df.withColumnsRenamed({old: new for old, new in mapping.items() if old in df.columns})


def drop_unnamed_columns(df: DataFrame, marker: str = "Unnamed:") -> DataFrame:
    """Drop columns whose name marks a blank header cell (``Unnamed:`` by default) or is blank."""
    return df.drop(*[c for c in df.columns if marker in c or not c.strip()])
