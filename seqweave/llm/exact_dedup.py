"""Exact deduplication against a persistent index of text digests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqweave.llm.storage import shared_path, stored


def open_index(spark: SparkSession, table: str, path: str, buckets: int = 64) -> None:
    """Attach the digest index kept at ``path`` to the name ``table``, creating it if needed.

    The index is a Parquet table bucketed and sorted by digest, so joins on the digest read it
    without a shuffle.  Files written by earlier sessions are found again; ``buckets`` must
    stay the same over the life of an index and should grow with the expected corpus.
    """
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} (digest BINARY, keep_id BIGINT) USING parquet "
              f"CLUSTERED BY (digest) SORTED BY (digest) INTO {int(buckets)} BUCKETS LOCATION '{path}'")


def add_documents(docs: DataFrame, table: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Deduplicate ``docs`` against the index ``table`` and append the texts it lacks.

    Texts are equal when they are identical character by character; null counts as empty.  A
    text that the index holds already keeps the document recorded there.  Of equal new texts
    the largest id stays.

    Returns one row per input row: ``doc_id, keep_id, group_size`` (rows of this batch with the
    text, plus one if an earlier batch holds it), ``kept`` and ``text_sha256``.  Rows repeated
    with one id are each marked as kept; an empty input leaves the index as it is.
    """
    spark = docs.sparkSession
    digests = stored(docs.select(F.col(id_col).cast("long").alias("doc_id"),
                                 F.unhex(F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256)).alias("digest")), "digests")
    groups = digests.groupBy("digest").agg(F.max("doc_id").alias("last_id"), F.count("*").alias("n"))
    known = spark.table(table)
    fresh = groups.join(known.hint("merge"), "digest", "left_anti")
    buckets = int(next(r.data_type for r in spark.sql(f"DESCRIBE FORMATTED {table}").collect() if r.col_name == "Num Buckets"))
    (fresh.select("digest", F.col("last_id").alias("keep_id")).repartition(buckets, "digest")
     .write.insertInto(table))
    spark.catalog.refreshTable(table)
    in_batch = groups.join(spark.table(table).hint("merge"), "digest")
    new_here = F.col("keep_id") == F.col("last_id")
    decided = in_batch.select("digest", "keep_id", (F.col("n") + F.when(new_here, 0).otherwise(1)).alias("group_size"))
    return (digests.join(decided, "digest")
            .select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Add every row of ``documents`` to a new digest index and report which rows stay."""
    path = shared_path(spark, "digest_index")
    table = path.rsplit("/", 1)[1].replace("-", "_")
    open_index(spark, table, path)
    return add_documents(spark.read.parquet(f"{folder}/documents.parquet"), table)
