"""SAM text: header lines and typed alignment records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ordered import prefix_sum

SAM_FIELDS = [("qname", "string"), ("flag", "int"), ("rname", "string"), ("pos", "int"),
              ("mapq", "int"), ("cigar", "string"), ("rnext", "string"), ("pnext", "int"),
              ("tlen", "int"), ("seq", "string"), ("qual", "string")]


def _keys(tags):
    return F.transform(tags, lambda t: F.substring_index(t, ":", 1))


def _tag_map(tags):
    """Map from an array of KEY:VALUE strings; of repeated keys the first counts."""
    first = F.filter(tags, lambda t, i: F.array_position(_keys(tags), F.substring_index(t, ":", 1)) == i + 1)
    return F.map_from_entries(F.transform(first, lambda t: F.struct(
        F.substring_index(t, ":", 1).alias("k"),
        F.substring(t, F.instr(t, ":") + 1, 1 << 30).alias("v"))))


def parse_sam(lines: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(records, headers, rejects)`` from deduplicated SAM lines.

    records: path, line_no, the 11 typed SAM fields, tags map<TAG, TYPE:VALUE>, tag_list
    (the tag strings in their original order, for writing back);
    headers: path, line_no, line; rejects: path, line_no, line, n_fields, for lines with under
    11 fields or a repeated tag.
    """
    is_head = F.col("line").startswith("@")
    headers = lines.where(is_head).select("path", "line_no", "line")
    body = lines.where(~is_head).withColumn("f", F.split("line", "\t"))
    n = F.size("f")
    tag_list = F.when(n > 11, F.slice("f", 12, F.greatest(n - 11, F.lit(1)))).otherwise(F.array().cast("array<string>"))
    body = body.withColumn("tag_list", tag_list)
    good = (n >= 11) & (F.size(F.array_distinct(_keys(F.col("tag_list")))) == F.size("tag_list"))
    rejects = body.where(~good).select("path", "line_no", "line", n.alias("n_fields"))
    ok = body.where(good)
    cols = []
    for i, (name, typ) in enumerate(SAM_FIELDS):
        v = F.get(F.col("f"), i)
        cols.append((v.try_cast(typ) if typ != "string" else v).alias(name))
    records = ok.select("path", "line_no", *cols, "tag_list")
    records = records.withColumn("tags", _tag_map(F.col("tag_list")))
    return records, headers, rejects


def tag_value(tag: str):
    """VALUE part of a tag (without its TYPE prefix), null when absent."""
    v = F.col("tags")[tag]
    return F.substring(v, F.instr(v, ":") + 1, 1 << 30)


def tag_int(tag: str):
    return tag_value(tag).try_cast("int")


def parse_headers(headers: DataFrame) -> DataFrame:
    """Typed header lines: path, line_no, type, tags map (key -> value at the first
    colon), block (number of @HD lines at or before the line in its file)."""
    parts = F.split("line", "\t")
    kv = F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(1)))
    kv = F.when(F.size(parts) > 1, kv).otherwise(F.array().cast("array<string>"))
    typed = headers.select(
        "path", "line_no", F.substring("line", 2, 2).alias("type"),
        _tag_map(kv).alias("tags"))
    typed = prefix_sum(typed, ["path"], "line_no", (F.col("type") == "HD").cast("int"), "block", inclusive=True)
    return typed.withColumn("block", F.col("block").cast("int"))
