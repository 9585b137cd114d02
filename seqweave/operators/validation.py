"""Faults of alignment files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import cigar as C
from ..sources import sam
from .alignments import FIRST, PAIRED, SECOND, UNMAPPED, bit, is_primary

NUMBERS = {"flag": 1, "pos": 3, "mapq": 4, "pnext": 7, "tlen": 8}  # integer fields and their places


def find_problems(lines: DataFrame, edits: DataFrame) -> DataFrame:
    """One row ``path, line_no, problem`` for each fault of each record in SAM ``lines``.

    ``unreadable``: under 11 fields, a repeated tag, or a number that is no integer; such records take
    no part in the other checks.  ``unknown_contig`` and ``unknown_read_group``: not in the file's header.
    ``past_end``: beyond the contig's length.  ``cigar_length`` and ``quality_length``: another length than
    the sequence.  ``wrong_nm``: another edit count than ``edits`` (``path, line_no, nm``) has, unless
    length or place are wrong.  ``repeated_primary``: a mate with several primary records.
    ``missing_mate``: a paired record whose partner the file lacks.
    """
    records, headers, rejects = sam.parse_sam(lines)
    parts = F.split("line", "\t")
    numeric = lambda place: F.get(parts, place).rlike(r"^[+-]?\d+$")
    wrong = F.array_contains(F.array(*[numeric(place) for place in NUMBERS.values()]), False)
    broken = lines.where(~F.col("line").startswith("@") & wrong).select("path", "line_no")
    unreadable = rejects.select("path", "line_no").union(broken).distinct()
    r = records.join(broken, ["path", "line_no"], "left_anti")

    tags = sam.parse_headers(headers)
    contigs = tags.where("type = 'SQ'").groupBy("path", F.col("tags")["SN"].alias("rname")).agg(F.max(F.col("tags")["LN"].try_cast("long")).alias("size"), F.lit(True).alias("known"))
    groups = tags.where("type = 'RG'").select("path", F.col("tags")["ID"].alias("rg"), F.lit(True).alias("grouped")).distinct()
    r = r.withColumn("rg", sam.tag_value("RG")).join(contigs, ["path", "rname"], "left").join(groups, ["path", "rg"], "left").join(edits, ["path", "line_no"], "left")

    # Primary records are counted per read and mate first, so that no read is gathered.
    mate = F.col("flag").bitwiseAND(FIRST | SECOND)
    r = r.withColumn("mate", mate).withColumn("primary", is_primary())
    mates = r.where("primary").groupBy("path", "qname", "mate").agg(F.count("*").alias("n_same"))
    mates = mates.withColumn("n_mates", F.count("*").over(Window.partitionBy("path", "qname")))
    r = r.join(mates, ["path", "qname", "mate"], "left")

    ops = C.cigar_ops("cigar")
    has_seq, has_cigar = F.col("seq") != "*", F.col("cigar") != "*"
    past_end = ~bit("flag", UNMAPPED) & has_cigar & (F.col("pos") - 1 + C.ref_length(ops) > F.col("size"))
    cigar_length = has_cigar & has_seq & (C.sum_ops(ops, "MIS=X") != F.length("seq"))
    sound = ~F.coalesce(past_end, F.lit(False)) & ~cigar_length
    problems = {
        "unknown_contig": (F.col("rname") != "*") & F.col("known").isNull(),
        "past_end": past_end,
        "cigar_length": cigar_length,
        "quality_length": has_seq & (F.col("qual") != "*") & (F.length("seq") != F.length("qual")),
        "unknown_read_group": F.col("rg").isNotNull() & F.col("grouped").isNull(),
        "wrong_nm": sound & (sam.tag_int("NM") != F.col("nm")),
        "repeated_primary": F.col("primary") & (F.col("n_same") > 1),
        "missing_mate": F.col("primary") & bit("flag", PAIRED) & (F.col("n_mates") == 1),
    }
    found = F.explode(F.array_compact(F.array(*[F.when(rule, name) for name, rule in problems.items()])))
    return r.select("path", "line_no", found.alias("problem")).unionByName(unreadable.withColumn("problem", F.lit("unreadable")))
