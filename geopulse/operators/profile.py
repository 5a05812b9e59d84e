"""Data-quality profiles: null counts, statistics, quantiles, spans and funnels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopulse.functions import round_half_even


def null_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Missing values per column in one pass: ``column, nulls, rows``."""
    cols = list(columns or df.columns)
    counts = df.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(cols)],
    )
    long = counts.select(
        "rows",
        F.inline(
            F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"n{i}").alias("nulls")) for i, c in enumerate(cols)])
        ),
    )
    return long.select("column", "nulls", "rows")


def summary_statistics(df: DataFrame, measures: Sequence[str], places: int = 3) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max per measure.

    Quartiles use exact linear interpolation (``percentile``), which holds
    every value of a measure; use it on summaries whose size is bounded by
    weeks and provinces.  For event-sized inputs use approx_quartiles.
    """
    long = df.select(
        F.inline(
            F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("x")) for m in measures])
        )
    )
    # One null value per measure gives every measure a row, also over an empty table.
    named = F.array(*[F.struct(F.lit(m).alias("measure"), F.lit(None).cast("double").alias("x")) for m in measures])
    long = long.unionByName(df.sparkSession.range(1).select(F.inline(named)))
    x = F.col("x")
    q = F.percentile(x, [0.25, 0.5, 0.75])
    stats = long.groupBy("measure").agg(
        F.count(x).alias("count"),
        F.avg(x).alias("mean"),
        F.stddev_samp(x).alias("std"),
        F.min(x).alias("min"),
        q.alias("q"),
        F.max(x).alias("max"),
    )
    def r(c):
        return round_half_even(c, places)

    return stats.select(
        "measure",
        "count",
        r(F.col("mean")).alias("mean"),
        r(F.when(F.col("count") >= 2, F.col("std"))).alias("std"),
        r(F.col("min")).alias("min"),
        r(F.col("q")[0]).alias("q25"),
        r(F.col("q")[1]).alias("q50"),
        r(F.col("q")[2]).alias("q75"),
        r(F.col("max")).alias("max"),
    )


def approx_quartiles(df: DataFrame, keys: Sequence[str], value: str, accuracy: int = 10000) -> DataFrame:
    """Exact count, min and max with sketch-based quartiles per group.

    ``percentile_approx`` keeps a bounded quantile sketch per group and merges
    sketches across tasks, so it scales to any group size; the rank error is
    at most ``count / accuracy``.
    """
    x = F.col(value)
    q = F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy)
    agg = df.where(x.isNotNull()).groupBy(*keys).agg(
        F.count(x).alias("count"), F.min(x).alias("min"), q.alias("q"), F.max(x).alias("max")
    )
    return agg.select(
        *keys,
        "count",
        "min",
        F.col("q")[0].alias("q25"),
        F.col("q")[1].alias("q50"),
        F.col("q")[2].alias("q75"),
        "max",
    )


def date_span(df: DataFrame, col: str = "date") -> DataFrame:
    """Earliest and latest date and the days between them."""
    agg = df.agg(F.min(col).alias("earliest"), F.max(col).alias("latest"))
    return agg.select("earliest", "latest", F.datediff("latest", "earliest").cast("int").alias("days"))


def table_shape(df: DataFrame, distinct: dict[str, str]) -> DataFrame:
    """Rows, columns and exact distinct counts of some columns."""
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.lit(len(df.columns)).cast("int").alias("columns"),
        *[F.count_distinct(F.col(c)).alias(name) for name, c in distinct.items()],
    )
