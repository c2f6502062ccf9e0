"""Forecasts of weekly median rents.

A neighbourhood's median is noisy because of listing turnover. The forecast partially reverts the latest median to its
recent baseline and applies the market-wide drift. The mean reversion rate is chosen by backtesting on earlier weeks.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    desc,
    explode,
    expm1,
    lag,
    lit,
    log1p,
    median,
    min_by,
    row_number,
    zeroifnull,
)

from leasetrail.models.place_regression import clamp, fixed_point_sum

RECENT_WEEKS = 8
MEAN_REVERSION_RATES = (0.1, 0.2, 0.3, 0.4, 0.5)

# Larger weekly changes in log rent reflect the listing mix or data entry errors rather than the market.
MAX_WEEKLY_CHANGE = 0.05


def forecast_rents(
    weekly_rents: DataFrame, first_week: date, horizon: int
) -> DataFrame:
    """Return `actual_rent`, `naive_rent` and `forecast_rent` per neighbourhood for `horizon` weeks from `first_week`.

    `weekly_rents` holds `median_rent` and `priced_count` per `neighbourhood` and `week_start`. Rows from `first_week`
    onwards are used only for `actual_rent`.
    """
    backtest = _build_forecast_components(
        weekly_rents, first_week - timedelta(weeks=horizon), horizon
    )
    abs_errors = [
        F.abs(log1p(_mean_reverting_forecast(reversion_rate)) - log1p("actual_rent"))
        for reversion_rate in MEAN_REVERSION_RATES
    ]
    total_errors = backtest.agg(
        *(zeroifnull(fixed_point_sum(error)) for error in abs_errors)
    ).first()
    _, reversion_rate = min(zip(total_errors, MEAN_REVERSION_RATES))
    return _build_forecast_components(weekly_rents, first_week, horizon).select(
        "neighbourhood",
        "week_start",
        "actual_rent",
        "naive_rent",
        _mean_reverting_forecast(reversion_rate).alias("forecast_rent"),
    )


def _mean_reverting_forecast(reversion_rate: float) -> Column:
    return expm1(
        (1 - reversion_rate) * col("latest_level")
        + reversion_rate * col("usual_level")
        + col("growth")
    )


def _build_forecast_components(
    weekly_rents: DataFrame, first_week: date, horizon: int
) -> DataFrame:
    """Compute the components of each forecast. Levels are log rents projected to `first_week` using the market drift."""
    week_offset = datediff("week_start", lit(first_week)) / 7
    history = weekly_rents.filter(week_offset < 0)
    drift = _estimate_market_drift(history)
    level = log1p("median_rent") - drift * week_offset
    recency_rank = row_number().over(
        Window.partitionBy("neighbourhood").orderBy(desc("week_start"))
    )
    actuals = weekly_rents.select(
        "neighbourhood", "week_start", col("median_rent").alias("actual_rent")
    )
    return (
        history.withColumn("age", recency_rank)
        .filter(col("age") <= RECENT_WEEKS)
        .groupBy("neighbourhood")
        .agg(
            min_by("median_rent", "age").alias("naive_rent"),
            min_by(level, "age").alias("latest_level"),
            median(level).alias("usual_level"),
        )
        .withColumn(
            "week_start",
            explode(
                lit(
                    [
                        first_week + timedelta(weeks=weeks_ahead)
                        for weeks_ahead in range(horizon)
                    ]
                )
            ),
        )
        .withColumn("growth", drift * week_offset)
        .join(actuals, ["neighbourhood", "week_start"], "left")
    )


def _estimate_market_drift(history: DataFrame) -> float:
    """Return the mean weekly change in log rent across all neighbourhoods, weighted by priced listing count."""
    window_spec = Window.partitionBy("neighbourhood").orderBy("week_start")
    level = log1p("median_rent")
    elapsed_weeks = datediff("week_start", lag("week_start").over(window_spec)) / 7
    weekly_changes = history.select(
        "priced_count",
        ((level - lag(level).over(window_spec)) / elapsed_weeks).alias("change"),
    ).dropna()
    clamped_change = clamp(col("change"), -MAX_WEEKLY_CHANGE, MAX_WEEKLY_CHANGE)
    return (
        weekly_changes.agg(
            fixed_point_sum(clamped_change * col("priced_count"))
            / F.sum("priced_count")
        ).first()[0]
        or 0.0
    )
