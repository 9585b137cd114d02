"""Ordered running aggregates without a window over a whole file.

A window partitioned only by file sends every line of the file to one task.  These
helpers compute the same running values in two levels instead: lines are grouped in
blocks of consecutive positions; a small per-block table carries totals across blocks
(one row per block, so it stays tiny) and a window bounded by the block size finishes
the job inside each block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 1 << 14


def prefix_sum(df: DataFrame, part: list[str], order: str, value: Column, out: str,
               inclusive: bool = False, block: int = BLOCK) -> DataFrame:
    """Add ``out`` = sum of ``value`` over rows of the same ``part`` with a smaller
    ``order`` (plus the row itself when ``inclusive``).  ``order`` must be unique within
    ``part``."""
    d = df.withColumn("_v", value).withColumn("_blk", F.floor(F.col(order) / block))
    sums = d.groupBy(*part, "_blk").agg(F.sum("_v").alias("_bs"))
    before = Window.partitionBy(*part).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(*part, "_blk", F.coalesce(F.sum("_bs").over(before), F.lit(0)).alias("_carry"))
    hi = 0 if inclusive else -1
    inner = Window.partitionBy(*part, "_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, hi)
    d = d.withColumn("_in", F.coalesce(F.sum("_v").over(inner), F.lit(0)))
    return (d.join(sums, [*part, "_blk"])
            .withColumn(out, (F.col("_carry") + F.col("_in")).cast("long"))
            .drop("_v", "_blk", "_in", "_carry"))


def last_marker(df: DataFrame, part: list[str], order: str, marker: Column, out: str,
                block: int = BLOCK) -> DataFrame:
    """Add ``out`` = the greatest non-null ``marker`` at or before each row (as-of lookup
    of the latest header line, for instance)."""
    d = df.withColumn("_m", marker).withColumn("_blk", F.floor(F.col(order) / block))
    per = d.groupBy(*part, "_blk").agg(F.max("_m").alias("_bm"))
    before = Window.partitionBy(*part).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    per = per.select(*part, "_blk", F.max("_bm").over(before).alias("_carry"))
    inner = Window.partitionBy(*part, "_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumn("_in", F.max("_m").over(inner))
    return (d.join(per, [*part, "_blk"])
            .withColumn(out, F.coalesce(F.col("_in"), F.col("_carry")))
            .drop("_m", "_blk", "_in", "_carry"))


def since_marker(df: DataFrame, part: list[str], order: str, marker: Column, value: Column, at: str, out: str,
                 block: int = BLOCK) -> DataFrame:
    """Add ``at`` = the ``order`` of the latest row with ``marker`` at or before each row, and ``out`` = the
    sum of ``value`` from that row up to this one, which is left out; both null before the first marker.

    One step for what :func:`last_marker` and :func:`prefix_sum` give one after the other; as each of
    them reads its rows twice, the rows are read twice here and not four times."""
    d = df.withColumn("_v", value).withColumn("_head", marker).withColumn("_blk", F.floor(F.col(order) / block))
    inner = Window.partitionBy(*part, "_blk").orderBy(order)
    d = d.withColumn("_in", F.coalesce(F.sum("_v").over(inner.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    mark = F.when(F.col("_head"), F.struct(F.col(order).alias("at"), F.col("_in").alias("sum")))
    per = d.groupBy(*part, "_blk").agg(F.coalesce(F.sum("_v"), F.lit(0)).alias("_total"), F.max(mark).alias("_bm"))
    before = Window.partitionBy(*part).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    per = per.withColumn("_sum", F.coalesce(F.sum("_total").over(before), F.lit(0)))
    carried = F.when(F.col("_bm").isNotNull(), F.struct(F.col("_bm.at").alias("at"), (F.col("_sum") + F.col("_bm.sum")).alias("sum")))
    per = per.select(*part, "_blk", "_sum", F.max(carried).over(before).alias("_carry"))
    d = d.withColumn("_m", F.max(mark).over(inner.rowsBetween(Window.unboundedPreceding, 0)))
    since = F.coalesce(F.col("_in") - F.col("_m.sum"), F.col("_sum") + F.col("_in") - F.col("_carry.sum"))
    return (d.join(per, [*part, "_blk"]).withColumn(at, F.coalesce("_m.at", "_carry.at")).withColumn(out, since.cast("long"))
            .drop("_v", "_head", "_blk", "_in", "_m", "_sum", "_carry"))


def next_position(df: DataFrame, part: list[str], order: str, out: str, block: int = BLOCK) -> DataFrame:
    """Add ``out`` = the next greater ``order`` of the same ``part``, null on the last row."""
    d = df.withColumn("_blk", F.floor(F.col(order) / block))
    firsts = d.groupBy(*part, "_blk").agg(F.min(order).alias("_first"))
    firsts = firsts.select(*part, "_blk", F.lead("_first").over(Window.partitionBy(*part).orderBy("_blk")).alias("_after"))
    d = d.withColumn("_in", F.lead(order).over(Window.partitionBy(*part, "_blk").orderBy(order)))
    return d.join(firsts, [*part, "_blk"]).withColumn(out, F.coalesce("_in", "_after")).drop("_blk", "_in", "_after")
