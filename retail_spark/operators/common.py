"""Small helpers shared by the operators."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_spark.sources.sinks import materialize


def max_value(df: DataFrame, column: str, default: int = 0) -> int:
    """The largest value of an id column (``default`` when empty).

    New ids are allocated above it.  This is one aggregate whose single
    number comes back to the driver; no rows do.
    """
    row = df.agg(F.max(column).alias("m")).first()
    return default if row is None or row["m"] is None else int(row["m"])


#: Rows that one task of a large join or aggregate takes, about.
TASK_ROWS = 1 << 19


def task_count(df: DataFrame, rows: int | None = None) -> int:
    """Into how many parts to deal ``df``, or ``rows`` rows made from it, so that each has about ``TASK_ROWS``.

    Spark merges small shuffle partitions until about one for each core is
    left, whose memory then grows with the table.  A count given to
    ``repartition`` is kept.
    """
    rows = df.count() if rows is None else rows
    return max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(rows / TASK_ROWS))


def dedupe_by(df: DataFrame, key: str) -> DataFrame:
    """One row per ``key`` when rows sharing the key are identical copies.

    Aggregation with ``any_value`` is partial (map-side), so a key resent
    many times is reduced before the shuffle.
    """
    others = [c for c in df.columns if c != key]
    return df.groupBy(key).agg(*[F.any_value(c).alias(c) for c in others]).select(*df.columns)


def numbered(df: DataFrame, order: list[str], name: str, work: str) -> DataFrame:
    """Add ``name``, the row's place from 1 in the order of the columns ``order``, which must be unique.

    Rows are dealt to tasks by ranges of ``order`` and written to ``work``;
    places inside a range are then shifted by the rows of the ranges before,
    so no task sees more than one range.
    """
    ranges = materialize(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), work)
    sizes = ranges.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    inside = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return (ranges.withColumn("_inside", inside).join(F.broadcast(starts), "_range")
            .withColumn(name, F.col("_before") + F.col("_inside")).drop("_range", "_inside", "_before"))


def running_by_blocks(df: DataFrame, part: str, order: str, values: dict[str, tuple[str, object]],
                      block_width: int, inclusive: bool = False, known: DataFrame | None = None) -> DataFrame:
    """Running sums or maxima per ``part`` in ``order``, spread over blocks.

    ``values`` maps an output name to ``(kind, expr)`` with kind ``"sum"``
    or ``"max"``.  Without ``inclusive`` the current row is left out.
    Rows are cut into blocks of ``block_width`` consecutive ``order`` values:
    a window over ``(part, block)`` covers the rows inside a block, and a
    window over the per-block totals (one row per block) adds everything
    before the block.  A ``part`` holding a large share of all rows is thus
    spread over its blocks instead of landing in one task.  ``order`` must
    be unique within ``part`` when ``inclusive`` is false.  The columns of
    ``known``, at most one row per ``part``, are added through the block totals,
    so the rows themselves are not dealt anew for them.
    """
    agg = {"sum": F.sum, "max": F.max}
    blk = F.floor(F.col(order) / F.lit(block_width)).cast("bigint")
    staged = df.withColumn("_blk", blk)
    frame_end = Window.currentRow if inclusive else -1
    inner = Window.partitionBy(part, "_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, frame_end)
    for name, (kind, expr) in values.items():
        staged = staged.withColumn(f"_x_{name}", expr).withColumn(f"_in_{name}", agg[kind](f"_x_{name}").over(inner))
    totals = staged.groupBy(part, "_blk").agg(*[agg[kind](f"_x_{n}").alias(f"_t_{n}")
                                                for n, (kind, _) in values.items()])
    before = Window.partitionBy(part).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(part, "_blk", *[agg[kind](f"_t_{n}").over(before).alias(f"_b_{n}")
                                           for n, (kind, _) in values.items()])
    if known is not None:
        totals = totals.join(known, part, "left")
    out = staged.join(totals, [part, "_blk"], "inner")
    for name, (kind, _) in values.items():
        if kind == "sum":
            combined = F.coalesce(F.col(f"_b_{name}"), F.lit(0)) + F.coalesce(F.col(f"_in_{name}"), F.lit(0))
        else:
            combined = F.greatest(F.col(f"_b_{name}"), F.col(f"_in_{name}"))
        out = out.withColumn(name, combined)
    return out.drop("_blk", *[f"_{k}_{n}" for n in values for k in ("x", "in", "b")])
