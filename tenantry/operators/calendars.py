"""Gap-filled daily and weekly time series. Their length is bounded by the date range, regardless of data volume."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_sub,
    explode,
    expr,
    lead,
    lit,
    sequence,
)

from tenantry.functions.dates import in_date_range, get_week_bounds, week_start
from tenantry.operators.joins import union_by_name


def fill_missing_days(
    daily_counts: DataFrame, keys: Sequence[str], date_col: str
) -> DataFrame:
    """Add a zero-filled row for each missing day between a key's first and last dates."""
    next_date = lead(date_col).over(Window.partitionBy(*keys).orderBy(date_col))
    measures = [name for name in daily_counts.columns if name not in (*keys, date_col)]
    return (
        daily_counts.withColumn("_until", coalesce(date_sub(next_date, 1), date_col))
        .withColumn("_day", explode(sequence(date_col, "_until")))
        .selectExpr(
            *keys,
            f"_day AS {date_col}",
            *(f"if(_day = {date_col}, {name}, 0) AS {name}" for name in measures),
        )
    )


def sum_by_week(
    first_week: date, last_week: date, *event_dfs: DataFrame, **agg_overrides: Column
) -> DataFrame:
    """Sum each measure by ``week_start`` over the range, filling weeks that have no events with 0.

    Each input DataFrame has a date column ``day`` and its own numeric measures. Unioning them lets the
    whole report share one small shuffle instead of joining an aggregate per measure. Keyword arguments
    replace the default sum with a custom aggregate for the named measure.
    """
    offsets = event_dfs[0].sparkSession.range(
        0, (last_week - first_week).days + 1, 7, numPartitions=1
    )
    weeks = offsets.select(
        date_add(lit(first_week), col("id").cast("int")).alias("day")
    )
    combined_df = union_by_name(weeks, *event_dfs).where(
        in_date_range("day", first_week, get_week_bounds(last_week)[1])
    )
    sums = {
        name: expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in combined_df.columns
        if name != "day"
    }
    return combined_df.groupBy(week_start("day").alias("week_start")).agg(
        *(sums | agg_overrides).values()
    )
