"""FASTQ framing by line position.

A quality line may itself start with ``@``, so records cannot be found by pattern;
they are framed by position: the lines of a file with ``line_no`` 4r .. 4r+3 form
record ``r``.  This is one aggregation keyed by ``(path, line_no div 4)`` – it needs no
ordering of a whole file and splits evenly however large a single file is.  Re-loaded
copies of a line are identical and fall together in it, so the text is shuffled once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

READ_SCHEMA = "path string, read_id bigint, name string, comment string, seq string, qual string"


def _framed(lines: DataFrame) -> DataFrame:
    pos = F.col("line_no") % 4
    return lines.groupBy("path", F.expr("line_no div 4").alias("read_id")).agg(
        *[F.max(F.when(pos == i, F.col("line"))).alias(f"l{i}") for i in range(4)],
        F.coalesce(F.bit_count(F.bit_or(F.expr("shiftleft(1, int(line_no % 4))"))), F.lit(1)).cast("long").alias("n_lines"))


def _good(f: DataFrame) -> Column:
    return ((F.col("n_lines") == 4) & F.col("l0").startswith("@") & F.col("l2").startswith("+")
            & (F.length("l1") == F.length("l3")))


def parse_fastq(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(reads, rejects)`` from FASTQ lines ``(path, line_no, line)``; copies of a line count once.

    reads: path, read_id, name, comment, seq, qual (text kept exactly);
    rejects: path, read_id, line_no (first line of the record), n_lines, reason.
    """
    f = _framed(lines)
    good = _good(f)
    head = F.col("l0")
    reads = f.where(good).select(
        "path", "read_id",
        F.regexp_extract(head, r"^@([^ \t]*)", 1).alias("name"),
        F.when(head.rlike(r"^@[^ \t]*[ \t]"), F.regexp_extract(head, r"^@[^ \t]*[ \t](.*)$", 1)).alias("comment"),
        F.col("l1").alias("seq"), F.col("l3").alias("qual"))
    reason = (F.when(F.col("n_lines") < 4, F.lit("incomplete"))
              .when(~F.col("l0").startswith("@"), F.lit("bad_header"))
              .when(~F.col("l2").startswith("+"), F.lit("bad_separator"))
              .otherwise(F.lit("length_mismatch")))
    rejects = f.where(~good).select("path", "read_id", (F.col("read_id") * 4).alias("line_no"),
                                    "n_lines", reason.alias("reason"))
    return reads, rejects



