"""Finding benchmark items inside training documents."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SHINGLE = 5
MATCH_SCHEMA = "doc_id long, item_id long, first_word int, n_words int, similarity double"
_WORD = re.compile(r"\w+")
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _codes(ids: np.ndarray, k: int) -> np.ndarray:
    """One 64-bit code per run of ``k`` words; zero where a word occurs in no item."""
    n = len(ids) - k + 1
    code, known = np.zeros(n, np.uint64), np.ones(n, bool)
    for i in range(k):
        part = ids[i:i + n]
        code = (code ^ part.astype(np.uint64)) * _MIX
        code ^= code >> np.uint64(31)
        known &= part > 0
    return np.where(known, code | np.uint64(1), np.uint64(0))


def _simhash(codes: np.ndarray) -> int:
    bits = np.unpackbits(codes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(bits * 2 > len(codes), bitorder="little").view("<u8")[0])


def _similarity(a: Counter, b: Counter) -> float:
    """Weighted Jaccard similarity; a shingle weighs as much as it occurs."""
    return (a & b).total() / (a | b).total()


class ItemIndex:
    """SimHash fingerprints of the items, filed by item size and by each of ``radius + 1``
    blocks of bits.  Two fingerprints within ``radius`` bits agree in at least one block, so a
    lookup by block misses none of them."""

    def __init__(self, items: list[tuple[int, str]], threshold: float, radius: int):
        self.threshold, self.radius = threshold, radius
        self.words: dict[str, int] = {}
        edges = [64 * i // (radius + 1) for i in range(radius + 2)]
        self.blocks = [(a, (1 << (b - a)) - 1) for a, b in zip(edges, edges[1:])]
        self.sizes = defaultdict(lambda: defaultdict(list))
        self.known = defaultdict(set)
        for item_id, text in items:
            words = _WORD.findall((text or "").lower())
            if not words:
                continue
            ids = np.array([self.words.setdefault(w, len(self.words) + 1) for w in words])
            codes = _codes(ids, min(SHINGLE, len(ids)))
            entry = (item_id, _simhash(codes), Counter(codes.tolist()))
            self.known[min(SHINGLE, len(ids))].update(entry[2])
            for b, (shift, mask) in enumerate(self.blocks):
                self.sizes[len(ids)][b, entry[1] >> shift & mask].append(entry)
        self.known = {k: np.array(sorted(v), np.uint64) for k, v in self.known.items()}

    def matches(self, text: str) -> dict[int, tuple[float, int, int]]:
        """Best ``(similarity, first word, words)`` for each item found in ``text``."""
        get, words = self.words.get, _WORD.findall(text.lower())
        ids = np.fromiter((get(w, 0) for w in words), np.int64, len(words))
        found: dict[int, tuple[float, int, int]] = {}
        hits = {}
        for k, known in self.known.items():
            if len(ids) >= k:
                codes = _codes(ids, k)
                at = np.minimum(np.searchsorted(known, codes), len(known) - 1)
                hits[k] = np.concatenate(([0], np.cumsum(known[at] == codes)))
        if not any(total[-1] for total in hits.values()):
            return found
        # Words of no item get numbers of their own; with one code for all of them, their
        # shingles would vote alike on every bit and pull the fingerprint away from the item's.
        unknown = np.flatnonzero(ids == 0)
        ids[unknown] = [crc32(words[i].encode("utf-8", "replace")) | 1 << 32 for i in unknown.tolist()]
        every = {k: _codes(ids, k) for k in hits}
        for size, table in self.sizes.items():
            k, width = min(SHINGLE, size), min(size, len(ids))
            if width < k:
                continue
            codes, total = every[k], hits[k]
            n = width - k + 1
            # A window this similar to an item shares at least so many shingles with the items.
            least = self.threshold / (1 + self.threshold) * (n + size - k + 1) - 1e-9
            for start in np.flatnonzero(total[n:] - total[:-n] >= least).tolist():
                window = codes[start:start + n]
                print_, seen, weights = _simhash(window), set(), Counter(window.tolist())
                for b, (shift, mask) in enumerate(self.blocks):
                    for item_id, other, shingles in table.get((b, print_ >> shift & mask), ()):
                        if item_id not in seen and (print_ ^ other).bit_count() <= self.radius:
                            seen.add(item_id)
                            alike = _similarity(weights, shingles)
                            if alike >= self.threshold:
                                found[item_id] = max(found.get(item_id, (0, 0, 0)), (alike, -start, width))
        return {i: (s, -at, w) for i, (s, at, w) in found.items()}


def find_items(docs: DataFrame, items: DataFrame, threshold: float = 0.8, radius: int = 20, block_items: int = 5000,
               id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find the benchmark ``items`` (``item_id, text``) that occur in ``docs``.

    A window as many words long as an item slides over each document.  Windows whose SimHash
    lies within ``radius`` bits of an item's are compared exactly, by the weighted similarity
    of their five-word shingles.  Windows with too few words in common with any item to reach
    ``threshold`` are not fingerprinted.  A window that is only just similar enough differs in
    about ten bits, so a radius of 20 reaches practically all.

    Words are runs of letters, digits and underscores in lower case.  Items under five words
    must occur word for word; null and wordless items or documents match nothing.  Documents
    shorter than an item are compared whole.  Items go to the tasks in blocks of at most about
    ``block_items``, so their memory is bounded for any number of items.

    Returns ``doc_id, item_id, first_word, n_words, similarity``: the best window of each item
    found in each row of ``docs``.
    """
    blocks = max(1, -(-items.count() // block_items))
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    found = None
    for block in range(blocks):
        chosen = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).select("item_id", "text")
        part = texts.mapInArrow(_matcher([tuple(r) for r in chosen.collect()], threshold, radius), MATCH_SCHEMA)
        found = part if found is None else found.union(part)
    return found


def _matcher(items: list[tuple[int, str]], threshold: float, radius: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = ItemIndex(items, threshold, radius)
        for b in batches:
            rows = [(doc.as_py(), item, at, n, alike) for doc, text in zip(b.column("doc_id"), b.column("text"))
                    for item, (alike, at, n) in index.matches(text.as_py()).items()]
            if rows:
                types = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.float64())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                                 ["doc_id", "item_id", "first_word", "n_words", "similarity"])
    return run


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Items of ``benchmark`` found in any row of ``documents``."""
    return find_items(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
