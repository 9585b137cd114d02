"""Access to the raw input tables of a data folder.

Every input is a Parquet table of text lines (``path, line_no, line``) or a small
manifest.  Line tables may hold re-loaded copies of the same ``(path, line_no)`` row;
copies are identical, so they are removed by key before any parsing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import table_path

LINE_TABLES = ("genome_lines", "read_lines", "sam_lines", "exon_hit_lines")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def distinct_lines(df: DataFrame) -> DataFrame:
    """Keep one row per ``(path, line_no)``; copies of a line are identical."""
    return df.dropDuplicates(["path", "line_no"])


def lines(spark: SparkSession, root: str, name: str, path_like: str | None = None) -> DataFrame:
    """Deduplicated line table, optionally restricted to paths matching a SQL LIKE pattern
    (the filter is applied before the shuffle and pushed into the Parquet scan)."""
    df = read_table(spark, root, name)
    if path_like is not None:
        df = df.where(df.path.like(path_like))
    return distinct_lines(df)
