"""SimHash near-duplicate groups found by joining a binary trie with itself."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqweave.llm.components import connected_components
from seqweave.llm.storage import stored
from seqweave.session import cut_lineage

BITS = 64
SEED = 42
CHUNK = 1 << 16


def fingerprint(text: bytes, shingle: int) -> int:
    """64-bit SimHash of the word shingles of ``text``: a bit is set when over half of the
    shingle hashes have it.  Text without words gives zero."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    ends = np.cumsum(sizes + 1) - 1
    k = min(shingle, len(words))
    starts, stops = (ends - sizes)[:len(words) - k + 1].tolist(), ends[k - 1:].tolist()
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(starts), CHUNK):
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED)
                           for a, b in zip(starts[at:at + CHUNK], stops[at:at + CHUNK])], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(starts), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, bits`` (fingerprint as a signed long) of every row; null text counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            bits = [fingerprint(t.as_py() or b"", shingle) for t in b.column("text")]
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(bits, pa.int64())], ["doc_id", "bits"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text")).mapInArrow(
        run, "doc_id long, bits long")


def _rotated(bits: Column, by: int) -> Column:
    return bits if by == 0 else F.shiftleft(bits, by).bitwiseOR(F.shiftrightunsigned(bits, BITS - by))


def _depths(first: int, count: int) -> list[int]:
    """Depths at which the walk stops to prune: every three bits while ``count`` values leave
    nodes with many children, then in two long steps."""
    dense = min(max(first, count.bit_length() + 3), BITS)
    return sorted({*range(3, first, 3), *range(first, dense + 1, 3), (dense + BITS) // 2, BITS})


def near_pairs(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """All pairs ``a, b`` of different values in ``prints`` (column ``bits``, no value twice)
    that differ in at most ``max_bits`` bits.

    The values form a binary trie.  The walk starts with the pair (root, root) and goes down
    both sides together: a pair of nodes is replaced by the pairs of their children, and it is
    dropped as soon as their paths differ in more bits than the budget allows.  Cut into
    ``n`` sections, two near values differ in at most ``max_bits // n`` bits in one of them, so
    one trie per section, with that section on top, can hold its upper part to this smaller
    budget and together they still find every pair.
    """
    sections = max(1, (max_bits + 2) // 2)
    found, count = None, prints.count()
    for s in range(sections):
        start, end = BITS * s // sections, BITS * (s + 1) // sections
        leaves = prints.select(_rotated(F.col("bits"), start).alias("leaf"))
        node = lambda depth: F.shiftrightunsigned("leaf", BITS - depth)
        pairs, above = None, 0
        for step, depth in enumerate(_depths(end - start, count), 1):
            budget = max_bits // sections if depth <= end - start else max_bits
            parent = node(above) if above else F.lit(0).cast("long")
            children = leaves.select(parent.alias("up"), node(depth).alias("node")).distinct()
            left = children.select(F.col("up").alias("a"), F.col("node").alias("x"))
            right = children.select(F.col("up").alias("b"), F.col("node").alias("y"))
            if pairs is None:
                pairs = left.select("a").distinct().select("a", F.col("a").alias("b"))
            pairs = (pairs.join(left, "a").join(right, "b")
                     .where((F.col("a") < F.col("b")) | (F.col("x") <= F.col("y")))
                     .where(F.bit_count(F.col("x").bitwiseXOR(F.col("y"))) <= budget)
                     .select(F.col("x").alias("a"), F.col("y").alias("b")))
            if step % 3 == 0 and depth < BITS:
                pairs = cut_lineage(pairs)  # keeps the plan, and the driver that holds it, small
            above = depth
        back = (BITS - start) % BITS
        part = cut_lineage(pairs.where("a != b").select(_rotated(F.col("a"), back).alias("a"), _rotated(F.col("b"), back).alias("b")))
        found = part if found is None else found.union(part)
    return found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def near_duplicate_groups(docs: DataFrame, shingle: int = 4, max_bits: int = 4, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_bits`` bits.

    Returns ``doc_id, fingerprint`` (16 hexadecimal digits) and ``component_id``, the smallest
    id that the document reaches, one row per input row.  Null and wordless texts have
    fingerprint zero and are linked like any other.  Equal fingerprints are joined once, so a
    large group of copies costs as much as one document.
    """
    prints = stored(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    distinct = cut_lineage(prints.groupBy("bits").agg(F.min("doc_id").alias("first_id")))
    labels = connected_components(near_pairs(distinct.select("bits"), max_bits))
    labelled = distinct.join(labels.withColumnRenamed("node", "bits"), "bits", "left").select(
        "bits", "first_id", F.coalesce("component", "bits").alias("component"))
    lowest = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    ids = labelled.join(lowest, "component").select("bits", "component_id")
    return prints.join(ids, "bits").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of every row of ``documents``: four-word shingles, four bits."""
    return near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"))
