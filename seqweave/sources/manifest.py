"""The delivery manifest of read files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LATE_AFTER_DAYS = 7


def latest_deliveries(read_files: DataFrame) -> DataFrame:
    """One current row per file: the fields of its latest delivery, the number of
    deliveries, whether it arrived more than a week after the run, and a normalised
    platform name.  One aggregation shuffle keyed by path (``max_by`` picks the
    latest row map-side)."""
    latest = F.max_by(F.struct(*[c for c in read_files.columns if c != "path"]), "delivered_at")
    g = read_files.groupBy("path").agg(latest.alias("r"), F.count(F.lit(1)).alias("deliveries"))
    return g.select(
        "path",
        *[F.col("r")[c].alias(c) for c in read_files.columns if c != "path"],
        "deliveries",
    ).withColumn("platform", F.upper(F.trim("platform"))).withColumn(
        "late", F.col("delivered_at") > F.col("run_date") + F.expr(f"INTERVAL {LATE_AFTER_DAYS} DAYS"))


def files_of_format(read_files: DataFrame, fmt: str) -> DataFrame:
    return read_files.where(F.col("format") == fmt).select("path").distinct()
