"""CIGAR arithmetic as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def cigar_ops(cigar) -> Column:
    """Array of struct(len int, op string) parsed from a CIGAR string ('*' gives [])."""
    c = F.col(cigar) if isinstance(cigar, str) else cigar
    toks = F.regexp_extract_all(c, F.lit("([0-9]+[MIDNSHP=X])"), 1)
    return F.transform(toks, lambda t: F.struct(
        F.regexp_extract(t, "^([0-9]+)", 1).cast("int").alias("len"),
        F.regexp_extract(t, "([MIDNSHP=X])$", 1).alias("op")))


def sum_ops(ops: Column, letters: str) -> Column:
    """Sum of lengths of ops whose letter is in ``letters``."""
    return F.aggregate(ops, F.lit(0), lambda acc, o: acc + F.when(F.instr(F.lit(letters), o["op"]) > 0, o["len"]).otherwise(0))


def count_ops(ops: Column, letters: str) -> Column:
    return F.size(F.filter(ops, lambda o: F.instr(F.lit(letters), o["op"]) > 0))


def ref_length(ops: Column) -> Column:
    """Genome bases consumed: M, D, N, = and X."""
    return sum_ops(ops, "MDN=X")


def clip_left(ops: Column) -> Column:
    first = F.element_at(ops, 1)
    return F.when((F.size(ops) > 0) & first["op"].isin("S", "H"), first["len"]).otherwise(0)


def clip_right(ops: Column) -> Column:
    last = F.element_at(ops, -1)
    return F.when((F.size(ops) > 1) & last["op"].isin("S", "H"), last["len"]).otherwise(0)
