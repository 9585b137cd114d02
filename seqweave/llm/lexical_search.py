"""Ranked search for short texts in all documents, by range-maximum tables over posting lists."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seqweave.llm.storage import stored

#: Letters in lower case, digits and bytes of other scripts stay; all else separates terms.
_FOLD = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
_ID_BITS = 21
SEGMENT_POSTINGS = 1 << 20
SEGMENT_DOCS = 1 << 13
TABLE_ITEMS = 128
BATCH = 128

FEATURES = "doc_id long, n long, terms array<int>, counts array<int>"
HITS = "item_id long, doc_id long, score long, part int"


def terms(text: str | None) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, with A to Z in lower case."""
    return (text or "").encode("utf-8", "replace").translate(_FOLD).split()


def _features(numbers: dict[bytes, int]):
    """Length of every document and its counts of the sought terms."""
    schema = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("terms", pa.list_(pa.int32())), ("counts", pa.list_(pa.int32()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            sizes, found = [], []
            for text in b.column("text"):
                words = terms(text.as_py())
                sizes.append(len(words))
                seen = Counter(map(numbers.get, words))
                seen.pop(None, None)
                found.append(seen)
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(sizes, pa.int64()), pa.array([list(f) for f in found], pa.list_(pa.int32())),
                                              pa.array([list(f.values()) for f in found], pa.list_(pa.int32()))], schema=schema)
    return run


class Segment:
    """Posting lists of some documents with the greatest impact of every stretch of a list.

    Row ``k`` of ``table`` holds at ``i`` the greatest of the ``2 ** k`` postings from ``i`` on, as
    impact and place of its document in one number.
    """

    def __init__(self, doc_ids: np.ndarray, sizes: np.ndarray, lists: list[np.ndarray], counts: list[np.ndarray],
                 weights: np.ndarray, n_docs: int, n_terms: int):
        order = np.argsort(doc_ids, kind="stable")
        self.doc_ids = doc_ids[order]
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        doc = np.repeat(place, [len(x) for x in lists])
        term, tf = np.concatenate(lists).astype(np.int64), np.concatenate(counts).astype(np.int64)
        by = np.lexsort((doc, term))
        self.term, self.doc, tf = term[by], doc[by], tf[by]
        length = 50 + 50 * sizes[order] * n_docs // n_terms
        self.impact = weights[self.term] * (1_000_000_000 * tf // (1000 * tf + 20 * length[self.doc]))
        self.starts = np.searchsorted(self.term, np.arange(len(weights) + 1))
        longest = int(np.diff(self.starts).max(initial=1))
        self.table = [self.impact << _ID_BITS | self.doc]
        while (step := 1 << len(self.table) - 1) * 2 <= longest:
            self.table.append(np.maximum(self.table[-1], np.append(self.table[-1][step:], self.table[-1][-step:])))
        self.table = np.stack(self.table)

    def first_postings(self, wanted: np.ndarray) -> np.ndarray:
        """For every wanted term and document, the first posting of the term at or after the document."""
        row = np.full(len(self.starts), -1)
        row[wanted] = np.arange(len(wanted))
        row = row[self.term]
        ranks = np.zeros((len(wanted), len(self.doc_ids) + 1), np.int32)
        ranks[row[row >= 0], self.doc[row >= 0] + 1] = 1
        np.cumsum(ranks, axis=1, out=ranks)
        return ranks + self.starts[wanted][:, None].astype(np.int32)

    def search(self, ranks: np.ndarray, top: tuple[np.ndarray, np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray]:
        """Merge the best documents for the terms of ``ranks`` into ``top`` (scores and ids).

        Intervals of documents wait with a bound, the sum of every term's greatest impact inside.
        Those with the highest bounds are opened first: each is split at the document with the
        greatest single impact, which gets its exact score.  An interval is dropped once its bound,
        or its smallest id at an equal bound, can no longer reach the best ``k``.
        """
        scores, ids = top

        def measured(low: np.ndarray, high: np.ndarray):
            a, b = ranks[:, low], ranks[:, high]
            level = np.log2(np.maximum(b - a, 1)).astype(np.int32)
            a, last = np.minimum(a, self.table.shape[1] - 1), np.maximum(b - (1 << level), 0)
            best = np.where(b > ranks[:, low], np.maximum(self.table[level, a], self.table[level, last]), 0)
            return np.stack([low, high, (best >> _ID_BITS).sum(0), best.max(0) & (1 << _ID_BITS) - 1])

        waiting, batch = measured(np.array([0]), np.array([len(self.doc_ids)])), 1
        while True:
            bound = waiting[2]
            hopeful = bound > 0
            if len(scores) == k:
                hopeful &= (bound > scores[-1]) | ((bound == scores[-1]) & (self.doc_ids[waiting[0]] < ids[-1]))
            waiting = waiting[:, hopeful]
            if not waiting.shape[1]:
                return scores, ids
            if waiting.shape[1] > batch:
                order = np.argpartition(-waiting[2], batch)
                opened, waiting = waiting[:, order[:batch]], waiting[:, order[batch:]]
            else:
                opened, waiting = waiting, waiting[:, :0]
            batch = min(2 * batch, BATCH)
            low, high, _, middle = opened
            at = ranks[:, middle]
            exact = np.where(ranks[:, middle + 1] > at, self.impact[np.minimum(at, len(self.impact) - 1)], 0).sum(0)
            scores, ids = np.append(scores, exact), np.append(ids, self.doc_ids[middle])
            best = np.lexsort((ids, -scores))[:k]
            scores, ids = scores[best], ids[best]
            low, high = np.append(low, middle + 1), np.append(middle, high)
            waiting = np.append(waiting, measured(low[high > low], high[high > low]), axis=1)


def _search(items: list[tuple[int, np.ndarray]], weights: np.ndarray, n_docs: int, n_terms: int, k: int):
    schema = pa.schema([("item_id", pa.int64()), ("doc_id", pa.int64()), ("score", pa.int64()), ("part", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in items]

        def search(rows: list[pa.RecordBatch]) -> None:
            table = pa.Table.from_batches(rows).combine_chunks()
            lists, counts = (table[c].combine_chunks() for c in ("terms", "counts"))
            if not len(lists.flatten()):
                return
            cuts = np.cumsum(lists.value_lengths().to_numpy())[:-1]
            segment = Segment(table["doc_id"].to_numpy(), table["n"].to_numpy(), np.split(lists.flatten().to_numpy(), cuts),
                              np.split(counts.flatten().to_numpy(), cuts), weights, n_docs, n_terms)
            for at in range(0, len(items), TABLE_ITEMS):
                wanted = np.unique(np.concatenate([t for _, t in items[at:at + TABLE_ITEMS]]))
                ranks = segment.first_postings(wanted)
                for i, (_, sought) in enumerate(items[at:at + TABLE_ITEMS], at):
                    best[i] = segment.search(ranks[np.searchsorted(wanted, sought)], best[i], k)

        held, postings, docs = [], 0, 0
        for b in batches:
            for at in range(0, b.num_rows, 1024):
                held.append(part := b.slice(at, 1024))
                postings, docs = postings + len(part.column("terms").flatten()), docs + part.num_rows
                if postings >= SEGMENT_POSTINGS or docs >= SEGMENT_DOCS:
                    search(held)
                    held, postings, docs = [], 0, 0
        if held:
            search(held)
        part = TaskContext.get().partitionId()
        for (item, _), (scores, ids) in zip(items, best):
            if len(scores):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), item)), pa.array(ids), pa.array(scores),
                                                  pa.array(np.full(len(ids), part, np.int32))], schema=schema)
    return run


def _first(hits: DataFrame, by: list[str], k: int) -> DataFrame:
    order = Window.partitionBy(*by).orderBy(F.desc("score"), "doc_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search_documents(docs: DataFrame, items: DataFrame, k: int = 50, block_bytes: int = 1 << 23) -> DataFrame:
    """The ``k`` best of ``docs`` (``doc_id, text``) for each of ``items`` (``item_id, text``).

    The score is a whole-number BM25 over the item's distinct terms.  The documents' counts of all
    sought terms are written once; every task then indexes its share in segments and searches
    them best first (:meth:`Segment.search`), carrying the best found so far from one to the next.
    Items are taken in blocks of about ``block_bytes`` of text, the most that is sent to a task;
    each block reads the documents once.

    Returns ``item_id, rank, doc_id, score``, equal scores by ascending id.  Null texts have no
    terms, rows of one item id count as one item, documents without a sought term are not
    returned, and empty tables give no row.  Ids of documents must not repeat.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    asked = items.where("item_id is not null and text is not null").select(F.col("item_id").cast("long").alias("item_id"), "text")
    blocks = max(1, -(-(asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes))
    found = None
    for block in range(blocks):
        sought = {}
        for item, text in asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toLocalIterator():
            sought.setdefault(item, set()).update(terms(text))
        numbers = {t: i for i, t in enumerate(sorted(set().union(*sought.values())))}
        wanted = [(item, np.array(sorted(numbers[t] for t in ts))) for item, ts in sorted(sought.items()) if ts]
        features = stored(texts.mapInArrow(_features(numbers), FEATURES), "term_counts")
        n_docs, n_terms = features.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
        weights = np.zeros(len(numbers), np.int64)
        for term, df in features.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
            weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
        hits = features.where("n > 0").mapInArrow(_search(wanted, weights, n_docs, max(n_terms, 1), k), HITS)
        # Each task returns k documents an item at most; two steps keep the last one small.
        best = _first(_first(hits.withColumn("part", F.col("part") % 512), ["item_id", "part"], k), ["item_id"], k)
        found = best if found is None else found.unionByName(best)
    return found.select("item_id", "rank", "doc_id", "score")


def benchmark_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents most like every item of ``benchmark``."""
    read = lambda name: spark.read.parquet(f"{folder}/{name}.parquet")
    return search_documents(read("documents"), read("benchmark"))
