"""Read-preparation reports over the FASTQ files of a folder."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import pandas_udf
from pyspark.sql import functions as F

from ..operators import reads as R
from ..sources import fasta
from ..sources.tables import lines, read_table
from ..session import fresh_folder
from . import inputs as I


def read_fastq_files(spark: SparkSession, root: str, rejects_out: str | None = None) -> DataFrame:
    """FASTQ records framed by line position; malformed or cut records go to a rejects
    table (written to ``rejects_out``, by default a new folder beside the checkpoints)."""
    reads, rejects = I.fastq_records(spark, root)
    rejects.write.parquet(rejects_out or fresh_folder(spark, "fastq-rejects"))
    return reads


def latest_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """The current manifest row per file with delivery count and lateness."""
    return I.manifest_latest(spark, root).select("path", "read_group", "sample", "platform", "run_date",
                                                 "delivered_at", "deliveries", "late")


def normalize_reads(spark: SparkSession, root: str, backtrack: bool = False) -> DataFrame:
    """Names without mate suffix, bases folded to ACGTN, qualities on Phred+33."""
    return R.normalize_reads(I.reads_with_delivery(spark, root), backtrack).select("path", "read_id", "name", "seq", "qual")


def drop_casava_filtered(spark: SparkSession, root: str) -> DataFrame:
    """Reads left after removing Casava-filtered reads and their mates."""
    return R.drop_casava_filtered(I.reads_with_delivery(spark, root), I.manifest_latest(spark, root)).select(
        "path", "read_id", "name")


def extract_barcodes(spark: SparkSession, root: str, n: int = 6) -> DataFrame:
    """Reads with their first ``n`` bases moved into a barcode."""
    return R.extract_barcodes(I.reads_with_delivery(spark, root), I.manifest_latest(spark, root), n)


def trim_read_ends(spark: SparkSession, root: str, q: int = 20) -> DataFrame:
    """Kept length and clipped bases of each read after 3' quality trimming."""
    return R.trim_read_ends(I.reads_with_delivery(spark, root), q)


def read_quality_profile(spark: SparkSession, root: str) -> DataFrame:
    """Base quality and composition by sequencing cycle of every delivered FASTQ file."""
    return R.quality_profile(I.reads_with_delivery(spark, root))


def reverse_complement_reads(spark: SparkSession, root: str) -> DataFrame:
    """Each read on both strands."""
    reads, _ = I.fastq_records(spark, root)
    return R.both_strands(reads)


def pair_mate_files(spark: SparkSession, root: str, fail_on_clash: bool = False) -> DataFrame:
    """Mate files joined by record ordinal with a status per read; names that disagree are
    reported, or raise an error with ``fail_on_clash``."""
    return R.pair_mate_files(I.reads_with_delivery(spark, root), I.manifest_latest(spark, root), fail_on_clash)


def split_interleaved_reads(spark: SparkSession, root: str) -> DataFrame:
    """Mates and singles of interleaved files."""
    r = I.reads_with_delivery(spark, root).where(F.col("layout") == "interleaved")
    return R.split_interleaved(r)


def arrange_reads(spark: SparkSession, root: str, sort: bool = True, partitions: int = 4) -> DataFrame:
    """Paired reads sorted by ordinal and spread over ``partitions`` partitions."""
    pairs = pair_mate_files(spark, root).where(F.col("status") == "paired").select("r1_path", "read_id", "name1")
    return R.arrange(pairs, "read_id", sort, partitions)


def read_prep_report(spark: SparkSession, root: str, q: int = 20) -> DataFrame:
    """Per FASTQ file: good, rejected and Casava-filtered reads, bases and trimmed bases."""
    reads, rejects = I.fastq_records(spark, root)
    latest = I.manifest_latest(spark, root)
    rd = reads.join(latest.select("path", "quality_offset"), "path")
    per = R.trim_read_ends(rd, q, carry=("comment", "seq")).groupBy("path").agg(
        F.count(F.lit(1)).alias("reads"),
        F.sum(F.when(R.casava_filtered(), 1).otherwise(0)).alias("filtered"),
        F.sum(F.length("seq")).alias("bases"), F.sum("clip_len").alias("trimmed_bases"))
    rej = rejects.groupBy("path").agg(F.count(F.lit(1)).alias("rejected"))
    files = latest.where(F.col("format") == "fastq").select("path")
    out = files.join(per, "path", "left").join(rej, "path", "left").fillna(0, ["reads", "filtered", "bases", "trimmed_bases", "rejected"])
    return out.select("path", F.col("reads").cast("long"), F.col("rejected").cast("long"), F.col("filtered").cast("long"),
                      F.col("bases").cast("long"), F.col("trimmed_bases").cast("long"),
                      F.when(F.col("bases") > 0, F.round(F.col("trimmed_bases") / F.col("bases"), 9)).otherwise(F.lit(0.0)).alias("trimmed_share"))


def qual_to_fastq(spark: SparkSession, root: str, rejects_out: str | None = None, files: DataFrame | None = None) -> DataFrame:
    """FASTA long reads combined with their numeric QUAL records by record position.  Records
    without a partner, or whose names or lengths disagree, are written to ``rejects_out``, by
    default a new folder beside the checkpoints.  ``files`` limits the job to some rows of the manifest."""
    rf = read_table(spark, root, "read_files") if files is None else files
    fa = rf.where(F.col("format") == "fasta").select(F.col("path").alias("fa_path"), "read_group").distinct()
    qu = rf.where(F.col("format") == "qual").select(F.col("path").alias("q_path"), "read_group").distinct()
    pairs = fa.join(qu, "read_group")
    rl = lines(spark, root, "read_lines")
    fa_lines = rl.join(pairs.select(F.col("fa_path").alias("path")).distinct(), "path", "left_semi")
    q_lines = rl.join(pairs.select(F.col("q_path").alias("path")).distinct(), "path", "left_semi")
    fa_rec = fasta.fasta_records(fa_lines, upper=False).select(
        F.col("path").alias("fa_path"), F.col("file_order").alias("record"), F.col("name").alias("fa_name"), "seq")
    q_heads = fasta.fasta_headers(q_lines)
    # QUAL lines keep their spaces: join the numbers of a record with single spaces.
    from ..functions.ordered import last_marker
    tagged = last_marker(q_lines, ["path"], "line_no", F.when(F.col("line").startswith(">"), F.col("line_no")), "hdr")
    body = tagged.where(F.col("hdr").isNotNull() & ~F.col("line").startswith(">") & (F.trim("line") != ""))
    nums = body.groupBy("path", "hdr").agg(F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct("line_no", F.trim("line").alias("l")))), lambda s: s["l"]), " ").alias("qtext"))
    q_rec = q_heads.join(nums, ["path", "hdr"], "left").select(
        F.col("path").alias("q_path"), F.col("ordinal").cast("long").alias("record"), F.col("name").alias("q_name"), "qtext")
    q_rec = q_rec.withColumn("qual", F.array_join(F.transform(
        F.filter(F.split(F.coalesce("qtext", F.lit("")), r"\s+"), lambda x: x != ""),
        lambda x: F.char(x.cast("int") + 33)), ""))
    fa_rec = fa_rec.join(pairs, "fa_path")
    j = fa_rec.join(q_rec, ["q_path", "record"], "full_outer")
    ok = F.col("fa_name").isNotNull() & F.col("q_name").isNotNull() & (F.col("fa_name") == F.col("q_name")) & \
        (F.length("seq") == F.length("qual"))
    ok = F.coalesce(ok, F.lit(False))
    j.where(~ok).write.parquet(rejects_out or fresh_folder(spark, "qual-rejects"))
    return j.where(ok).select(F.col("fa_path").alias("path"), F.col("record").cast("long"), F.col("fa_name").alias("name"),
                              "seq", "qual")


def merge_overlapping_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Read pairs of the mate files fused into one read where the mates overlap (mate 2
    reverse-complemented), with consensus bases and qualities; otherwise the reason the
    merge was refused (:func:`~seqweave.functions.overlap.merge_pairs`)."""
    from ..functions.dna import reverse_complement
    from ..functions.overlap import merge_pairs
    from ..session import spread

    @pandas_udf("status string, seq string, qual string, offset int")
    def merge(s1: pd.Series, q1: pd.Series, s2: pd.Series, q2: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(merge_pairs(list(s1), list(q1), list(s2), list(q2)), columns=["status", "seq", "qual", "offset"])

    latest = I.manifest_latest(spark, root)
    reads = R.normalize_reads(I.reads_with_delivery(spark, root))
    pairs = R.mate_file_pairs(latest)
    m1 = reads.join(pairs.select(F.col("r1_path").alias("path"), "r2_path"), "path").select(
        F.col("path").alias("r1_path"), "r2_path", "read_id", F.col("seq").alias("s1"), F.col("qual").alias("q1"))
    m2 = reads.select(F.col("path").alias("r2_path"), "read_id", reverse_complement("seq").alias("s2"),
                      F.reverse("qual").alias("q2"))
    j = spread(m1.join(m2, ["r2_path", "read_id"]), "r1_path", "read_id", factor=2)
    out = j.withColumn("m", merge("s1", "q1", "s2", "q2"))
    return out.select("r1_path", "read_id", "m.status", "m.seq", "m.qual", "m.offset")
