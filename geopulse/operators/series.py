"""Week axis, dense weekly series, rolling means and top-k ranking.

Dashboard series are aligned to the *observed* week axis: weeks with at least
one event, in order.  A week without events is absent from the axis and the
rolling means count positions on it, not calendar weeks.

Dense output is built without joining a grid: the axis is a scalar subquery
holding a bounded array (one entry per observed week), and each entity's
sparse values become a map looked up at every axis week.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geopulse.functions import round_half_even


def week_axis(weekly: DataFrame) -> DataFrame:
    """Distinct weeks with a 1-based ``position``; columns ``position, week``.

    The frame holds one row per observed week, so numbering it in a single
    window partition is cheap.
    """
    weeks = weekly.select("week").distinct()
    return weeks.select(F.row_number().over(Window.orderBy("week")).cast("int").alias("position"), "week")


def axis_array(axis: DataFrame) -> Column:
    """The axis weeks as one ascending ``array<date>`` (scalar subquery)."""
    return axis.agg(F.array_sort(F.collect_list("week"))).scalar()


def value_maps(sparse: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Per entity, a ``week -> value`` map of its sparse rows (column ``m``)."""
    return sparse.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("week", value))).alias("m"))


def _lookup(m: Column, week: Column) -> Column:
    return F.coalesce(F.try_element_at(m, week).cast("double"), F.lit(0.0))


def dense_arrays(sparse: DataFrame, keys: Sequence[str], value: str, axis: DataFrame) -> DataFrame:
    """One row per entity with ``data``: its value at every axis week, 0.0 where absent."""
    maps = value_maps(sparse, keys, value).withColumn("_axis", axis_array(axis))
    return maps.select(*keys, F.transform(F.col("_axis"), lambda w: _lookup(F.col("m"), w)).alias("data"))


def dense_long(
    sparse: DataFrame,
    keys: Sequence[str],
    value: str | Sequence[str],
    axis: DataFrame,
    entities: DataFrame | None = None,
) -> DataFrame:
    """Long form of dense_arrays: one row per (entity, axis week).

    Columns: keys, ``position`` (1-based), ``week`` and ``value`` (or, when
    ``value`` lists several columns, one double column per name), 0.0 where
    the entity has no row.  ``entities`` may list extra keys that get an
    all-zero series.
    """
    names = [value] if isinstance(value, str) else list(value)
    packed = sparse.withColumn("_v", F.struct(*[F.col(n).cast("double").alias(n) for n in names]))
    maps = value_maps(packed, keys, "_v")
    if entities is not None:
        maps = entities.select(*keys).distinct().join(maps, list(keys), "left")
    maps = maps.withColumn("_axis", axis_array(axis))
    out_names = ["value"] if isinstance(value, str) else names

    def cell(w, i):
        hit = F.try_element_at(F.col("m"), w)
        vals = [F.coalesce(hit[n], F.lit(0.0)).alias(o) for n, o in zip(names, out_names)]
        return F.struct((i + 1).cast("int").alias("position"), w.alias("week"), *vals)

    return maps.select(*keys, F.inline(F.transform(F.col("_axis"), cell)))


def rolling_mean(value: Column, order: str, keys: Sequence[str] = (), n: int = 4, strict: bool = False) -> Column:
    """Trailing mean over this row and the ``n - 1`` rows before it.

    With ``strict`` the mean is null until ``n`` values exist; otherwise it is
    defined from the first row.  The frame counts rows, so it steps over weeks
    that are absent from the axis.
    """
    w = Window.orderBy(order).rowsBetween(-(n - 1), 0)
    if keys:
        w = Window.partitionBy(*keys).orderBy(order).rowsBetween(-(n - 1), 0)
    mean = F.avg(value).over(w)
    if strict:
        return F.when(F.count(value).over(w) == n, mean)
    return mean


def top_k(df: DataFrame, order: Sequence[Column], k: int, keys: Sequence[str] = (), rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` (per group of ``keys``), with a 1-based rank.

    ``row_number() <= k`` lets Spark keep only ``k`` rows per group in each
    task before the shuffle (a window group limit), so ranking never moves
    more than ``k`` rows per task and group.
    """
    w = Window.orderBy(*order) if not keys else Window.partitionBy(*keys).orderBy(*order)
    ranked = df.withColumn(rank_name, F.row_number().over(w).cast("int"))
    return ranked.where(F.col(rank_name) <= k)


def ranked_series(
    sparse: DataFrame,
    name_col: str,
    value: str,
    axis: DataFrame,
    k: int,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Top ``k`` names by summed ``value`` (ties by name), each with its dense series.

    Columns: keys, ``rank``, ``label``, ``data`` (one double per axis week).
    """
    group = [*keys, name_col]
    totals = sparse.groupBy(*group).agg(round_half_even(F.sum(value), 2).alias("_total"))
    top = top_k(totals, [F.col("_total").desc(), F.col(name_col).asc()], k, keys)
    chosen = sparse.join(top.select(*group, "rank"), group, "left_semi")
    arrays = dense_arrays(chosen, group, value, axis)
    return top.join(arrays, group, "inner").select(
        *keys, "rank", F.col(name_col).alias("label"), "data"
    )
