"""Document quality by co-training on words and on page metadata."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seqweave.llm.storage import stored

_TOKEN = re.compile(r"\w+|[^\w\s]+")
_COLUMNS = ["doc_id", "text", "lang", "source"]
SCORE_SCHEMA = "doc_id long, content_score double, metadata_score double, p_good double, accepted boolean"


def content_features(text: str) -> np.ndarray:
    """Hashes of the distinct words and symbol runs, and of how often a word repeats the one before."""
    tokens = _TOKEN.findall(text.lower())
    again = sum(a == b for a, b in zip(tokens, tokens[1:])) / max(len(tokens), 1)
    return np.fromiter((crc32(t.encode("utf-8", "replace")) for t in {*tokens, f"again {min(int(again * 20), 5)}"}), np.uint32).view(np.int32)


def metadata_features(text: str, lang: str | None, source: str | None) -> np.ndarray:
    """Hashes of origin, language, size and layout of a page; no words."""
    size, words = max(len(text), 1), text.split()
    letters = len(text.encode("utf-8", "replace").translate(None, b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"))
    marks = (len(text.encode("utf-8", "replace")) - letters) / size
    capitals = sum(map(str.isupper, words)) / max(len(words), 1)
    traits = {"lang": lang, "source": source, "size": size.bit_length(), "marks": min(int(marks * 40), 12),
              "capitals": int(capitals * 10), "word length": min(int(size / max(len(words), 1) * 2), 30),
              "lines": min(int(text.count("\n") / size * 500), 10),
              "distinct": f"{int(len(set(words)) / max(len(words), 1) * 10)} of {len(words).bit_length()}"}
    return np.array([crc32(f"{k}={v}".encode()) for k, v in traits.items()], np.uint32).view(np.int32)


def _newton(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression with an intercept on a few columns."""
    x = np.column_stack([x, np.ones(len(y))])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        h = (x * (p * (1 - p) + 1e-9)[:, None]).T @ x + np.eye(len(w)) * 1e-2
        w -= np.clip(np.linalg.solve(h, x.T @ (p - y) + 1e-2 * w), -5, 5)
    return w


@dataclass
class View:
    """A linear model over hashed features; ``scale`` turns its sum into a calibrated log-odds."""
    keys: np.ndarray
    weights: np.ndarray
    bias: float
    scale: np.ndarray

    @classmethod
    def fit(cls, rows: list[np.ndarray], y: np.ndarray, held: list[np.ndarray], held_y: np.ndarray) -> View:
        """Fit on the features whose share differs clearly between the classes, calibrate on held-out rows."""
        flat, owner = np.concatenate(rows), np.repeat(np.arange(len(rows)), [len(r) for r in rows])
        keys, column = np.unique(flat, return_inverse=True)
        good = np.bincount(column, weights=y[owner], minlength=len(keys))
        both, n1, n0 = np.bincount(column, minlength=len(keys)), y.sum(), len(y) - y.sum()
        share = both / len(y)
        z = np.abs(good / n1 - (both - good) / n0) / np.sqrt(share * (1 - share) * (1 / n1 + 1 / n0) + 1e-12)
        chosen = (z > 4) & (both >= 4)
        place = np.cumsum(chosen) - 1
        keep = chosen[column]
        keys, column, owner = keys[chosen], place[column[keep]], owner[keep]
        w, bias, m, v = np.zeros(len(keys) + 1), 0.0, 0.0, 0.0
        for step in range(1, 301):  # Adam on the whole sample
            total = np.bincount(owner, weights=w[column], minlength=len(y)) + w[-1]
            slack = 1 / (1 + np.exp(-np.clip(total, -30, 30))) - y
            g = np.append(np.bincount(column, weights=slack[owner], minlength=len(keys)), slack.sum()) / len(y) + 1e-4 * w
            m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
            w -= 0.1 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
        view = cls(keys, w[:-1], float(w[-1] + bias), np.array([1.0, 0.0]))
        view.scale = _newton(np.array([view.score(r) for r in held])[:, None], held_y)
        return view

    def scores(self, rows: pa.ListArray) -> np.ndarray:
        """Log-odds of many documents at once."""
        flat, sizes = rows.flatten().to_numpy(), rows.value_lengths().to_numpy()
        total = np.full(len(rows), self.bias)
        if len(self.keys):
            at = np.minimum(np.searchsorted(self.keys, flat), len(self.keys) - 1)
            total += np.bincount(np.repeat(np.arange(len(rows)), sizes), self.weights[at] * (self.keys[at] == flat), len(rows))
        return np.clip(self.scale[0] * total + self.scale[1], -30, 30)

    def score(self, features: np.ndarray) -> float:
        total = self.bias
        if len(self.keys):
            at = np.minimum(np.searchsorted(self.keys, features), len(self.keys) - 1)
            total += float(self.weights[at][self.keys[at] == features].sum())
        return float(np.clip(self.scale[0] * total + self.scale[1], -30, 30))


def co_train(labelled: list[tuple], surest=None, rounds: int = 4, step: int = 1000, sure: float = 0.97):
    """Fit both views and their combination.

    ``labelled`` holds ``(content, metadata, good)``.  After each round
    ``surest(views, limit, taken, step)`` gives the unlabelled documents that a view is surest of,
    as ``(view, log-odds, doc_id, content, metadata)``: at most ``step`` for each view and class,
    surest first, without the ids in ``taken[view]``.  The other view learns from them, in the
    class ratio of the labels.  Every fifth labelled row is held out to calibrate the views and to
    weigh them against each other; a view whose weight would be negative is left out.
    """
    y = np.array([r[2] for r in labelled], float)
    held = np.arange(len(y)) % 5 == 0
    learned = [{}, {}]  # document -> (features, label given by the other view)
    limit = np.log(sure / (1 - sure))
    for turn in range(rounds + 1):
        views = []
        for v in (0, 1):
            rows = [r[v] for r, h in zip(labelled, held) if not h] + [features for features, _ in learned[v].values()]
            views.append(View.fit(rows, np.append(y[~held], [label for _, label in learned[v].values()]),
                                  [r[v] for r, h in zip(labelled, held) if h], y[held]))
        if turn == rounds or not surest:
            break
        drawn = surest(views, limit, [list(learned[1]), list(learned[0])], step)
        for v in (0, 1):
            sides = [([r for r in drawn if r[0] == v and (r[1] > 0) == good], float(good), y.mean() if good else 1 - y.mean())
                     for good in (False, True)]
            n = min(step, *(len(found) / part for found, _, part in sides))
            for found, label, part in sides:
                learned[1 - v].update({doc: ((content, metadata)[1 - v], label) for _, _, doc, content, metadata in found[:int(n * part)]})
    both = np.array([[views[0].score(r[0]), views[1].score(r[1])] for r, h in zip(labelled, held) if h])
    mix = _newton(both, y[held])
    if mix[:2].min() < 0:
        used = int(np.argmax(mix[:2]))
        alone = _newton(both[:, [used]], y[held])
        mix = np.array([alone[0] * (used == 0), alone[0] * (used == 1), alone[1]])
    return views, mix


def _rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    return zip(*(batch.column(c).to_pylist() for c in _COLUMNS))


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        rows = [(content_features(t), metadata_features(t, lang, source)) for _, t, lang, source in _rows(b)]
        if rows:
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), *(pa.array(c, pa.list_(pa.int32())) for c in zip(*rows))],
                                             ["doc_id", "content", "metadata"])


def _surest(features: DataFrame, known: DataFrame):
    """Finds the documents outside ``known`` that a view is surest of, for :func:`co_train`."""
    def surest(views: list[View], limit: float, taken: list[list[int]], step: int) -> list[tuple]:
        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for b in batches:
                ids, own = b.column("doc_id").to_numpy(zero_copy_only=False), [v.scores(b.column(c)) for v, c in zip(views, ("content", "metadata"))]
                for v in (0, 1):
                    # A view is not heard where the other one clearly disagrees.
                    clear = (np.abs(own[v]) >= limit) & (own[v] * own[1 - v] > -limit) & ~np.isin(ids, taken[v])
                    yield pa.RecordBatch.from_arrays([pa.array(ids[clear]), pa.array(np.full(clear.sum(), v, np.int32)), pa.array(own[v][clear])],
                                                     ["doc_id", "view", "own"])

        found = (features.where("doc_id is not null").mapInArrow(score, "doc_id long, view int, own double")
                 .join(known.select("doc_id"), "doc_id", "left_anti").withColumn("good", F.col("own") > 0)
                 .withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(64))))
        for by in (["view", "good", "part"], ["view", "good"]):  # in two steps, so that no task gets all
            order = Window.partitionBy(*by).orderBy(F.abs("own").desc(), "doc_id")
            found = found.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= step)
        # At most four times ``step`` ids are broadcast.
        rows = features.join(F.broadcast(found.select("doc_id", "view", "own")), "doc_id").toArrow()
        out = [(v, own, doc, np.array(c.values, np.int32), np.array(m.values, np.int32))
               for v, own, doc, c, m in zip(rows["view"].to_pylist(), rows["own"].to_pylist(), rows["doc_id"].to_pylist(), rows["content"], rows["metadata"])]
        return sorted(out, key=lambda r: (-abs(r[1]), r[2]))
    return surest


def _pages(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"),
                       F.col("lang").cast("string").alias("lang"), F.col("source").cast("string").alias("source"))


def fit_quality(docs: DataFrame, labels: DataFrame, max_labelled: int = 6_000):
    """Learn document quality from ``docs`` (``doc_id, text, lang, source``) and ``labels``
    (``doc_id, quality, toxic``).

    A document is good when its quality is 1 and it is not toxic.  One view sees the words, one
    the page metadata; they teach each other on unlabelled documents (:func:`co_train`), all of
    which are scored in every round.  At most ``max_labelled`` labelled documents are read, chosen
    by a hash of the id.  Labels without quality are ignored; of repeated labels the worst counts.
    Returns None when either class has under ten labelled documents.
    """
    known = labels.where("quality is not null and doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        (F.min("quality") * (1 - F.coalesce(F.max("toxic"), F.lit(0)))).cast("int").alias("good"))
    features = stored(_pages(docs).mapInArrow(_features, "doc_id long, content array<int>, metadata array<int>"), "features")
    marked = known.join(features.select("doc_id"), "doc_id", "left_semi").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    # At most max_labelled pairs of numbers are broadcast.
    rows = features.join(F.broadcast(marked), "doc_id").select("content", "metadata", "good").toArrow()
    labelled = [(np.array(c.values, np.int32), np.array(m.values, np.int32), g) for c, m, g in
                zip(rows["content"], rows["metadata"], rows["good"].to_pylist())]
    del rows
    count = sum(r[2] for r in labelled)
    if min(count, len(labelled) - count) < 10:
        return None
    return co_train(labelled, _surest(features, known))


def _judge(model, text: str, lang: str | None, source: str | None) -> tuple:
    """Score of either view, probability of a good document, and whether it is accepted."""
    if model is None:
        return None, None, None, True
    (content, metadata), mix = model
    a, m = content.score(content_features(text)), metadata.score(metadata_features(text, lang, source))
    p = float(1 / (1 + np.exp(-np.clip(mix[0] * a + mix[1] * m + mix[2], -30, 30))))
    return a, m, p, p >= 0.5


def score_quality(docs: DataFrame, model) -> DataFrame:
    """Score every document with a model of :func:`fit_quality`.

    Returns ``doc_id, content_score, metadata_score`` (calibrated log-odds), ``p_good`` and
    ``accepted``, one row per input row.  Null texts count as empty.  Without a model the scores
    are null and every document is accepted.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if out := [(doc, *_judge(model, *rest)) for doc, *rest in _rows(b)]:
                types = (pa.int64(), pa.float64(), pa.float64(), pa.float64(), pa.bool_())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)],
                                                 ["doc_id", "content_score", "metadata_score", "p_good", "accepted"])

    return _pages(docs).mapInArrow(score, SCORE_SCHEMA)


def keep_good(docs: DataFrame, model) -> DataFrame:
    """The rows of ``docs`` that the model accepts, with all their columns."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield b.filter(pa.array([_judge(model, text or "", lang, source)[-1] for _, text, lang, source in _rows(b)], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every row of ``documents``, learned from ``labels``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return score_quality(docs, fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet")))
