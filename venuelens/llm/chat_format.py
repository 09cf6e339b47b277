"""Turn records of many chat layouts into one chat template, with a loss mask.

Each record is recognised by a fingerprint: a hash over the nested paths of its
filled fields. The fingerprint selects a declarative mapping to canonical turns
(role, text), so files of different layouts can be read together and formatted
in one pass. Fields that no layout names are ignored.

A turn becomes ``<|turn|>role<|text|>text<|end|>``. Wherever a text or role
itself holds ``<|``, a backslash is set between the two characters (and one
more where some stand there already), so control strings never come from texts
and the original can be read back.

Turns are ordered by their number (null first), then role and text. Null roles and texts
count as empty. A record of no known layout, or with no turns, gives no turn.
Only DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
TURNS = "array<struct<turn:bigint,role:string,text:string>>"


def _said(*turns: tuple[str, Column]) -> Column:
    """Turns of fixed roles, without those that say nothing."""
    every = F.array(*(F.struct(F.lit(i).cast("long").alias("turn"), F.lit(role).alias("role"), text.cast("string").alias("text")) for i, (role, text) in enumerate(turns)))
    return F.filter(every, lambda t: t["text"].isNotNull())


def _listed(items: str, role: str, text: str) -> Callable[[], Column]:
    """Turns of a list of messages."""

    def turns() -> Column:
        names = F.create_map(*map(F.lit, ("human", "user", "gpt", "assistant")))
        return F.transform(items, lambda m, i: F.struct(i.cast("long").alias("turn"), F.coalesce(names[m[role]], m[role]).alias("role"), m[text].cast("string").alias("text")))

    return turns


@dataclass(frozen=True)
class Layout:
    """Paths that a layout always has and may have, and how its turns are read."""

    always: tuple[str, ...]
    maybe: tuple[str, ...]
    turns: Callable[[], Column]


LAYOUTS = (
    Layout((), ("turn", "role", "text"), lambda: F.array(F.struct(F.col("turn").cast("long").alias("turn"), _or_null("role"), _or_null("text")))),
    Layout(("prompt",), ("completion",), lambda: _said(("user", _or_null("prompt")), ("assistant", _or_null("completion")))),
    Layout(("instruction",), ("input", "output"), lambda: _said(("user", F.concat_ws("\n\n", _or_null("instruction"), _or_null("input"))), ("assistant", _or_null("output")))),
    Layout(("messages[].content",), ("messages[].role",), _listed("messages", "role", "content")),
    Layout(("conversations[].value",), ("conversations[].from",), _listed("conversations", "from", "value")),
)


def _or_null(name: str) -> Column:
    return F.col(name).cast("string").alias(name)


def _any_filled(name: str, kind: ArrayType, part: str) -> Column:
    """Whether any item of a list has the part."""
    return F.exists(F.coalesce(F.col(f"`{name}`"), F.expr(f"cast(array() as {kind.simpleString()})")), lambda item: item[part].isNotNull())


def filled_paths(schema: StructType) -> dict[str, Column]:
    """Every nested path of a schema, with a test whether a record fills it."""
    found = {}
    for field in schema:
        inner = field.dataType
        if isinstance(inner, ArrayType) and isinstance(inner.elementType, StructType):
            found |= {f"{field.name}[].{part}": _any_filled(field.name, inner, part) for part in inner.elementType.names}
        else:
            found[field.name] = F.col(f"`{field.name}`").isNotNull()
    return found


def _with_optional_fields(records: DataFrame) -> DataFrame:
    """The records with an empty column for every flat field that a layout may have and they lack."""
    present = [layout for layout in LAYOUTS if layout.always and {*layout.always} <= {*records.columns}]
    missing = {path for layout in present for path in layout.maybe} - {*records.columns}
    return records.withColumns({name: F.lit(None).cast("string") for name in sorted(missing)})


def canonical_turns(records: DataFrame) -> Column:
    """The turns of each record, by the layout that its fingerprint selects.

    Every layout has a fingerprint of its own fields, so fields that belong to
    others don't disturb it. If several know theirs, the one with most filled
    fields is taken, and of equals the first.
    """
    paths = filled_paths(records.schema)
    fits, read = [], []
    for layout in LAYOUTS:
        own = sorted(layout.always + layout.maybe)
        if not set(own) <= set(paths):
            continue
        forms = [sorted(layout.always + some) for n in range(len(layout.maybe) + 1) for some in combinations(layout.maybe, n)]
        fingerprint = F.xxhash64(F.concat_ws(",", *(F.when(paths[path], F.lit(path)) for path in own)))
        filled = reduce(Column.__add__, [paths[path].cast("int") for path in own])
        fits.append(F.when(fingerprint.isin([F.xxhash64(F.lit(",".join(form))) for form in forms]), filled))
        read.append(layout.turns().cast(TURNS))
    turns = F.expr(f"cast(array() as {TURNS})")
    best = F.greatest(*fits, F.lit(None).cast("int"), F.lit(None).cast("int"))
    for fit, own_turns in reversed([*zip(fits, read)]):
        turns = F.when(fit == best, own_turns).otherwise(turns)
    return turns


def escape(text: Column) -> Column:
    """The text without any ``<|``."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """The text that escape() was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_chats(records: DataFrame, key: str, trained_role: str = "assistant") -> DataFrame:
    """One formatted chat for each key.

    Returns the key, formatted, and loss_runs: for each turn how many code
    points to skip, to train on (the text of trained_role), and to skip again.
    """
    records = _with_optional_fields(records)
    turns = records.select(F.col(key).alias("_key"), canonical_turns(records).alias("_turns"))
    chats = turns.groupBy("_key").agg(F.array_sort(F.flatten(F.collect_list("_turns"))).alias("_turns"))
    role, text = (lambda t: escape(F.coalesce(t["role"], F.lit("")))), (lambda t: escape(F.coalesce(t["text"], F.lit(""))))
    head = lambda t: F.concat(F.lit(TURN), role(t), F.lit(TEXT))
    trained = lambda t: F.when(t["role"] == trained_role, F.length(text(t))).otherwise(0)
    return chats.select(
        F.col("_key").alias(key),
        F.array_join(F.transform("_turns", lambda t: F.concat(head(t), text(t), F.lit(END))), "").alias("formatted"),
        F.transform(
            "_turns",
            lambda t: F.struct(F.length(head(t)).alias("skip"), trained(t).alias("train"), (F.length(text(t)) - trained(t) + len(END)).alias("rest")),
        ).alias("loss_runs"),
    )


def read_chats(chats: DataFrame, key: str) -> DataFrame:
    """The turns (role, text) and the texts under the loss mask, read back from formatted chats."""
    parts = F.split("formatted", r"<\|end\|>")
    parts = F.slice(parts, 1, F.size(parts) - 1)
    read = chats.select(key, "formatted", "loss_runs", parts.alias("_parts"))
    inside = lambda p: F.substring_index(p, TEXT, 1)
    return read.select(
        key,
        "formatted",
        F.transform("_parts", lambda p: F.struct(unescape(F.substring_index(inside(p), TURN, -1)).alias("role"), unescape(F.substring_index(p, TEXT, -1)).alias("text"))).alias("turns"),
        F.zip_with("_parts", "loss_runs", lambda p, run: unescape(F.substring(p, run["skip"] + 1, run["train"]))).alias("trained"),
    )
