"""Exact ranks and running totals over tables too large to sort in a single task.

A window over a whole table, or over a few huge groups, runs on one task per group. This module instead sorts
the table with Spark's range partitioner and splits the sorted rows into fixed-size buckets (``band``). Windows
then run within each band, and only one subtotal per band is propagated between them.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    expr,
    first,
    monotonically_increasing_id,
)

from riskframe.functions.literals import numeric_array
from riskframe.operators.columns import aggregate
from riskframe.operators.reshape import union_all
from riskframe.workspace import checkpoint

SortOrder = Sequence[Column | str]

BAND_ROWS = 1 << 16
# ``monotonically_increasing_id`` starts the IDs of partition p at p times this value.
_PARTITION_STRIDE = 1 << 33
# Spark merges a top-k in a single task, which is the cheapest approach only for small k.
_MAX_TOP_K = 100_000
_TOP_K_ROWS_PER_TASK = 4_000


def sort_into_bands(
    df: DataFrame, order: SortOrder, band_rows: int = BAND_ROWS
) -> DataFrame:
    """Sort by ``order`` and add ``_row``, an increasing row ID, and ``band``, a bucket of consecutive rows.

    ``order`` must be unique per row, which keeps partitions balanced and task retries deterministic.
    Range bounds are resampled on each execution, so checkpoint the result before reading it twice.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    indexed_df = sorted_df.withColumn("_row", monotonically_increasing_id())
    return indexed_df.withColumn("band", expr(f"_row DIV {band_rows}"))


def with_position(df: DataFrame, order: SortOrder) -> tuple[DataFrame, int]:
    """Add ``position``, a zero-based row number sorted by ``order``. Return the DataFrame and its row count."""
    sorted_df = checkpoint(sort_into_bands(df, order, _PARTITION_STRIDE))
    sizes = dict(sorted_df.groupBy("band").count().collect())
    *offsets, row_count = accumulate(
        (sizes.get(band, 0) for band in range(max(sizes, default=0) + 1)), initial=0
    )
    position_expr = f"{numeric_array(offsets, 'BIGINT')}[CAST(band AS INT)] + _row % {_PARTITION_STRIDE}"
    return (
        sorted_df.withColumn("position", expr(position_expr)).drop("_row", "band"),
        row_count,
    )


def take_first_rows(df: DataFrame, order: SortOrder, limit: int) -> DataFrame:
    """Return the first ``limit`` rows by ``order``, checkpointed so that ties resolve the same way on every read."""
    if limit <= _MAX_TOP_K:
        return checkpoint(
            df.orderBy(*order)
            .limit(limit)
            .repartition(1 + limit // _TOP_K_ROWS_PER_TASK)
        )
    indexed_df = checkpoint(df.withColumn("_copy", monotonically_increasing_id()))
    ranked_df, _ = with_position(indexed_df, [*order, "_copy"])
    return ranked_df.filter(col("position") < limit).drop("position", "_copy")


def running_totals(
    df: DataFrame,
    order: SortOrder,
    measures: Sequence[str],
    by: Sequence[str] = (),
    band_rows: int = BAND_ROWS,
) -> DataFrame:
    """Add the inclusive cumulative sum ``<measure>_so_far`` and the total ``<measure>_total`` per ``by`` group."""
    sorted_df = checkpoint(sort_into_bands(df, [*by, *order], band_rows))
    subtotals_df = aggregate(
        sorted_df, [*by, "band"], {measure: f"sum({measure})" for measure in measures}
    )

    group_window = Window.partitionBy(*by).orderBy("band")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = subtotals_df.select(
        *by,
        "band",
        *(F.sum(measure).over(preceding_window).alias(measure) for measure in measures),
        *(
            F.sum(measure).over(full_window).alias(f"{measure}_total")
            for measure in measures
        ),
    )

    # Prepend each band's offsets and group totals as an extra row to avoid a join.
    band_window = Window.partitionBy(*by, "band").orderBy(asc_nulls_first("_row"))
    running_window = band_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    totals = {
        f"{measure}_so_far": F.sum(measure).over(running_window) for measure in measures
    }
    totals |= {
        f"{measure}_total": first(f"{measure}_total").over(running_window)
        for measure in measures
    }
    return (
        union_all([sorted_df, offsets_df])
        .withColumns(totals)
        .filter("_row IS NOT NULL")
        .drop("_row", "band")
    )


def small_running_totals(
    df: DataFrame, order: SortOrder, measures: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Like ``running_totals``, but use a single window. Only for groups whose size is known to be bounded."""
    group_window = Window.partitionBy(*by).orderBy(*order)
    frames = {
        "so_far": group_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        ),
        "total": group_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    return df.withColumns(
        {
            f"{measure}_{suffix}": F.sum(measure).over(frame)
            for suffix, frame in frames.items()
            for measure in measures
        }
    )
