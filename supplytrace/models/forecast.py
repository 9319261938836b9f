"""Short-term forecasts of monthly demand per item.

Most items have intermittent demand, too sparse to fit a model per item. Demand is therefore modelled as an
item's level times a hospital-wide activity factor, which reflects month length and a constant growth rate.
The level is estimated from the item's full history with exponentially decaying weights. A backtest selects
the half-life and the blend of weighted mean and weighted median.

Months are expressed as offsets from the first forecast month. Only negative offsets are used for training.
"""

from __future__ import annotations

import logging
import math
import statistics
from calendar import monthrange
from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import date
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from supplytrace.functions.dates import month_index, month_start
from supplytrace.functions.quantities import total
from supplytrace.schema import DELIVERIES
from supplytrace.scratch import materialize
from supplytrace.sources.dataset import Dataset

log = logging.getLogger(__name__)

# Zero-growth pseudo-observations added to the pairwise growth rates, so that a short history yields no trend.
ZERO_GROWTH_PRIOR_WEIGHT = 10

# Bounds the growth exponent, since compounding over centuries would overflow or underflow a float.
MAX_EXPONENT = 100


@dataclass(frozen=True)
class LevelEstimator:
    """Hyperparameters of a level estimate: the decay half-life in months and the median's weight in the blend."""

    half_life: float
    median_share: float


# Every candidate gives the mean some weight, so that every month contributes. Backtest ties go to the first.
LEVEL_ESTIMATORS = (
    LevelEstimator(12, 0.5),
    LevelEstimator(12, 0),
    LevelEstimator(12, 0.9),
    LevelEstimator(48, 0.5),
    LevelEstimator(3, 0),
    LevelEstimator(1.5, 0),
)


@dataclass(frozen=True)
class MonthlyActivityModel:
    """Expected activity per month, fitted on the months with demand (``busy``) prior to the ``before`` cutoff."""

    first_month: date
    busy: tuple[int, ...]
    before: int
    growth: float = 1.0

    @classmethod
    def fit(
        cls, first_month: date, monthly_totals: Mapping[int, float], before: int
    ) -> MonthlyActivityModel:
        """Estimate monthly growth as the median over all pairs of months, which is robust to outliers."""
        baseline = cls(
            first_month,
            tuple(sorted(month for month in monthly_totals if month < before)),
            before,
        )
        daily = {
            month: monthly_totals[month] / baseline.expected(month)
            for month in baseline.busy
        }
        growth_rates = [
            (daily[end] / daily[start]) ** (1 / (end - start))
            for start, end in combinations(daily, 2)
        ]
        return replace(
            baseline,
            growth=statistics.median(
                [*growth_rates, *[1.0] * ZERO_GROWTH_PRIOR_WEIGHT]
            ),
        )

    def expected(self, offset: int) -> float:
        """Return a month's activity factor, which is proportional to its expected demand."""
        years, month = divmod(self.first_month.month - 1 + offset, 12)
        exponent = max(-MAX_EXPONENT, min(offset * math.log(self.growth), MAX_EXPONENT))
        return monthrange(self.first_month.year + years, month + 1)[1] * math.exp(
            exponent
        )

    def rates(self) -> Column:
        """Return the demand ``rate`` and ``age`` of an item's training months with demand, highest rate first."""
        expected = F.map_from_arrays(
            F.lit(list(self.busy)).cast("array<int>"),
            F.lit(list(map(self.expected, self.busy))).cast("array<double>"),
        )
        history = F.map_filter("demand", lambda month, _: month < self.before)
        rates = F.transform_values(
            history,
            lambda month, qty: F.struct(
                (qty / expected[month]).alias("rate"),
                (self.before - month).alias("age"),
            ),
        )
        return F.sort_array(F.map_values(rates), asc=False)

    def level(self, estimator: LevelEstimator) -> Column:
        """Estimate an item's level from its ``rates`` column (see :meth:`rates`). Months without demand count as 0."""
        decay = 0.5 ** (1 / estimator.half_life)
        total_weight = sum(
            decay**age
            for age in range(
                1, self.before - min(self.busy, default=self.before - 1) + 1
            )
        )
        weight = f"power({decay}D, month.age) / {total_weight}D"
        mean = F.expr(
            f"aggregate(rates, 0D, (total, month) -> total + month.rate * {weight})"
        )
        median = F.expr(f"""aggregate(
                rates,
                struct(0D AS passed, 0D AS rate),
                (at, month) -> if(at.passed < 0.5, struct(at.passed + {weight} AS passed, month.rate AS rate), at),
                at -> if(at.passed < 0.5, 0D, at.rate))""")
        return (1 - estimator.median_share) * mean + estimator.median_share * median


def forecast_demand(deliveries: DataFrame, first_month: date, months: int) -> DataFrame:
    """Return forecast and actual demand for ``months`` from ``first_month``, for each item delivered before it."""
    offset = month_index("fecha") - month_index(F.lit(first_month))
    items = materialize(
        deliveries.filter(offset < months)
        .groupBy("insumo_codigo", offset.alias("offset"))
        .agg(total().alias("demand"))
        .groupBy("insumo_codigo")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("offset", "demand"))).alias(
                "demand"
            )
        )
        .filter(F.array_min(F.map_keys("demand")) < 0)
    )
    history = (
        items.select(F.explode("demand"))
        .filter("key < 0")
        .groupBy("key")
        .agg(F.sum("value").cast("double"))
    )
    totals = dict(history.collect())
    activity = MonthlyActivityModel.fit(first_month, totals, before=0)
    estimator = _select_level_estimator(
        items, MonthlyActivityModel.fit(first_month, totals, before=-months), months
    )
    log.info(
        "Forecasting demand by %s, with a monthly growth of %.1f %%",
        estimator,
        100 * (activity.growth - 1),
    )
    forecasts = [
        F.struct(
            F.add_months(month_start(F.lit(first_month)), month).alias("periodo"),
            _get_demand_at(month).alias("actual"),
            (F.col("level") * activity.expected(month)).alias("forecast"),
        )
        for month in range(months)
    ]
    levels = items.withColumn("rates", activity.rates()).withColumn(
        "level", activity.level(estimator)
    )
    return levels.select("insumo_codigo", F.inline(F.array(*forecasts)))


def _get_demand_at(offset: int) -> Column:
    return F.zeroifnull(F.col("demand")[offset].cast("double"))


def _select_level_estimator(
    items: DataFrame, activity: MonthlyActivityModel, months: int
) -> LevelEstimator:
    """Select the estimator with the lowest absolute error in a backtest over the last ``months`` of history."""
    candidates = items.withColumn("rates", activity.rates()).select(
        "demand",
        F.posexplode(F.array(*map(activity.level, LEVEL_ESTIMATORS))).alias(
            "method", "level"
        ),
    )
    error = sum(
        F.abs(F.col("level") * activity.expected(month) - _get_demand_at(month))
        for month in range(-months, 0)
    )
    best = (
        candidates.groupBy("method")
        .agg(F.sum(error).alias("error"))
        .orderBy("error", "method")
        .first()
    )
    return LEVEL_ESTIMATORS[best.method if best else 0]


def demand_forecast(
    spark: SparkSession,
    data_dir: str,
    first_month: date = date(2026, 1, 1),
    months: int = 3,
) -> DataFrame:
    """Forecast each item's monthly deliveries for purchase planning, three months ahead by default."""
    return forecast_demand(
        Dataset(spark, data_dir).movements(DELIVERIES), first_month, months
    )
