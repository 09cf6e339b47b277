"""Forecast of each outlet's daily ticket sales.

Spark sums the cleaned lines to one amount per outlet and day, so a series has
as many rows as the venue has days, however many lines it sold. Each series then
goes to one task, which fits several small models to it, lets them forecast
earlier weeks whose sales are known, and uses the one that did best.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HORIZON = 28
#: Earlier four-week stretches on which the models compete.
TRIALS = 4
#: A model replaces the plain weekday mean only if its error was smaller by this factor.
CLEAR_WIN = 0.97
#: Days a year has, for the yearly waves of the regression.
YEAR = 365.25


def weekday_mean(series: np.ndarray, days: np.ndarray, weeks: int = 8) -> np.ndarray:
    """The mean of the same weekday over the last weeks; days before the series begins count as 0."""
    recent = series[-7 * weeks :]
    age = np.arange(len(recent))[::-1]  # days before the last one
    return np.array([recent[(day + age) % 7 == 0].sum() for day in days]) / weeks


def weekday_median(series: np.ndarray, days: np.ndarray, weeks: int = 8) -> np.ndarray:
    """The median of the same weekday over the last weeks; single odd days don't move it."""
    recent = series[-7 * weeks :]
    age = np.arange(len(recent))[::-1]  # days before the last one
    return np.array([np.median(same) if len(same := recent[(day + age) % 7 == 0]) else 0.0 for day in days])


def regression(series: np.ndarray, days: np.ndarray, ridge: float = 3.0) -> np.ndarray:
    """Weekday levels, a trend and yearly waves, fitted by ridge regression; recent days weigh more."""
    n = len(series)

    def features(at: np.ndarray) -> np.ndarray:
        angle = 2 * np.pi * at / YEAR
        waves = [f(k * angle) for k in (1, 2) for f in (np.sin, np.cos)] if n > YEAR else []
        return np.column_stack([*(at % 7 == day for day in range(7)), at / YEAR - n / YEAR, *waves]).astype(float)

    own = features(np.arange(n))
    weight = 0.5 ** ((n - np.arange(n)) / (YEAR / 2))
    level = np.average(series, weights=weight)
    left = own.T @ (own * weight[:, None]) + ridge * np.eye(own.shape[1])
    fitted = np.linalg.solve(left, own.T @ (weight * (series - level)))
    return np.maximum(features(n - 1 + days) @ fitted + level, 0.0)


MODELS: tuple[Callable[[np.ndarray, np.ndarray], np.ndarray], ...] = (
    weekday_mean,
    lambda series, days: weekday_mean(series, days, 16),
    lambda series, days: weekday_mean(series, days, 26),
    weekday_median,
    regression,
    lambda series, days: (regression(series, days) + weekday_mean(series, days, 16)) / 2,
)


def forecast(series: np.ndarray, horizon: int = HORIZON) -> np.ndarray:
    """The next days of a daily series, by the model that forecast its past best."""
    days = np.arange(1, horizon + 1)
    errors = np.zeros(len(MODELS))
    for trial in range(1, TRIALS + 1):
        known, true = series[: -horizon * trial], series[len(series) - horizon * trial :][:horizon]
        if len(known) < 8 * 7:  # too short to tell the models apart
            break
        errors += [np.abs(model(known, days) - true).sum() for model in MODELS]
    best = int(np.argmin(errors))
    return MODELS[best if errors[best] < CLEAR_WIN * errors[0] else 0](series, days)


def forecast_outlet_sales(sales: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """outlet, day, predicted and actual gross amount for the last ``horizon`` days of the cleaned lines.

    The models see only days before these. Outlets without any line before them
    are left out; lines without an outlet are an outlet of their own, and days
    without lines count as 0.
    """
    dated = sales.where(F.col("business_date").isNotNull())
    daily = dated.groupBy("outlet", F.to_date("business_date").alias("day")).agg(F.sum("gross_amount").cast("double").alias("amount"))
    series = daily.withColumn("latest", daily.agg(F.max("day").alias("latest")).scalar())

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        latest = rows["latest"].iloc[0]
        age = np.array([(latest - day).days for day in rows["day"]])
        amounts = np.zeros(max(age.max() + 1, horizon))
        amounts[len(amounts) - 1 - age] = rows["amount"]
        days = horizon if age.max() >= horizon else 0  # an outlet that opened later has nothing to learn from
        return pd.DataFrame(
            {
                "outlet": pd.Series([rows["outlet"].iloc[0]] * days, dtype=object),
                "day": pd.Series([latest - dt.timedelta(days=back) for back in reversed(range(days))], dtype=object),
                "predicted": forecast(amounts[:-horizon], horizon) if days else np.zeros(0),
                "actual": amounts[len(amounts) - days :],
            }
        )

    return series.groupBy("outlet").applyInPandas(run, "outlet string, day date, predicted double, actual double")
