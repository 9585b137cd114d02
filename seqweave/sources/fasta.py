"""FASTA (and QUAL) framing.

Records span many lines.  Each line finds its record by an as-of lookup of the latest
header line at or before it, and its offset inside the record by a running sum of line
lengths; both come from one two-level running aggregate of ``functions.ordered`` so no task
ever holds a whole file.  Sequence stays line-sized: ``fasta_pieces`` is the
scalable representation used by the genome jobs, and whole records are only assembled
when a report asks for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ordered import prefix_sum, since_marker


def fasta_headers(lines: DataFrame) -> DataFrame:
    """One row per record: path, hdr (line_no of its header), name, comment, ordinal
    (0-based record order within its file)."""
    h = lines.where(F.col("line").startswith(">")).select(
        "path", F.col("line_no").alias("hdr"),
        F.regexp_extract("line", r"^>([^\s]*)", 1).alias("name"),
        F.when(F.col("line").rlike(r"^>[^\s]*\s"), F.regexp_extract("line", r"^>[^\s]*\s+(.*)$", 1)).alias("comment"))
    return prefix_sum(h, ["path"], "hdr", F.lit(1), "ordinal").withColumn("ordinal", F.col("ordinal").cast("int"))


def fasta_pieces(lines: DataFrame, upper: bool = True) -> DataFrame:
    """Sequence lines tagged with their record: path, hdr, line_no, piece, start (offset
    of the piece within its record).  Blank lines are skipped; bases upper-cased."""
    head = F.col("line").startswith(">")
    piece = F.regexp_replace("line", r"\s", "")
    text = lines.select("path", "line_no", head.alias("head"), F.when(head, "").otherwise(F.upper(piece) if upper else piece).alias("piece"))
    tagged = since_marker(text, ["path"], "line_no", F.col("head"), F.length("piece"), "hdr", "start")
    return tagged.where(F.col("hdr").isNotNull() & (F.length("piece") > 0)).select("path", "hdr", "line_no", "piece", "start")


def fasta_records(lines: DataFrame, upper: bool = True) -> DataFrame:
    """Whole records: path, name, comment, seq, length, file_order, offset (sum of the
    lengths of earlier records of the same file).  Assembling ``seq`` puts a record in
    one row; genome jobs use ``fasta_pieces`` / tiles instead."""
    heads = fasta_headers(lines)
    pieces = fasta_pieces(lines, upper)
    seqs = pieces.groupBy("path", "hdr").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("start", "piece"))), lambda s: s["piece"]), "")
        .alias("seq"))
    rec = heads.join(seqs, ["path", "hdr"], "left").withColumn("seq", F.coalesce("seq", F.lit("")))
    rec = rec.withColumn("length", F.length("seq"))
    rec = prefix_sum(rec, ["path"], "hdr", F.col("length"), "offset")
    return rec.select("path", "name", "comment", "seq", "length",
                      F.col("ordinal").alias("file_order"), "offset")


def record_lengths(lines: DataFrame) -> DataFrame:
    """Record catalog without assembling sequences: path, hdr, name, comment, ordinal,
    length, n_ambs (letters other than A, C, G, T), offset."""
    heads = fasta_headers(lines)
    pieces = fasta_pieces(lines)
    agg = pieces.groupBy("path", "hdr").agg(
        F.sum(F.length("piece")).alias("length"),
        F.sum(F.length(F.regexp_replace("piece", "[ACGT]", ""))).alias("n_ambs"))
    rec = heads.join(agg, ["path", "hdr"], "left").fillna(0, ["length", "n_ambs"])
    rec = prefix_sum(rec, ["path"], "hdr", F.col("length"), "offset")
    return rec.withColumn("length", F.col("length").cast("int")).withColumn("n_ambs", F.col("n_ambs").cast("int"))
