"""Framing of FASTA text: records and offsets, and how often the text is read for them."""

from pyspark.sql import functions as F

from seqweave.functions.ordered import since_marker
from seqweave.plans import inputs


def test_values_since_the_latest_marker_cross_blocks(spark):
    marked = {3, 4, 11}
    rows = [(path, i, i in marked, i * i) for path in ("a", "b") for i in range(20) if i % 7]
    df = spark.createDataFrame(rows, "path string, at int, head boolean, n int")
    got = {(r.path, r["at"]): (r.hdr, r.since) for r in since_marker(df, ["path"], "at", F.col("head"), F.col("n"), "hdr", "since", block=4).collect()}
    for path, at, *_ in rows:
        head = max((m for m in marked if m <= at), default=None)
        since = None if head is None else sum(n for p, i, _, n in rows if p == path and head <= i < at)
        assert got[path, at] == (head, since)


def test_genome_text_is_read_four_times_for_its_tiles(spark, data_folder):
    plan = inputs.genome_tiles(spark, data_folder("sf0.001"))._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("FileScan parquet") <= 4  # headers and text, each for its blocks and for its lines
