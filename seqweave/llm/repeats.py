"""Removal of passages that occur earlier in the corpus, byte for byte."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seqweave.llm.storage import stored

MIN_BYTES = 100
CORE = 32
_BYTE_NAMES = np.random.default_rng(20).integers(0, 2**64, 256, dtype=np.uint64)
_MIX = np.uint64(0x9E3779B97F4A7C15)
PARTS = 64


def _pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Name of a string from the names of its two parts, in order."""
    x = (left ^ (left >> np.uint64(29))) * _MIX + right
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _names(text: bytes, size: int) -> np.ndarray:
    """Names of all substrings of ``size`` bytes by prefix doubling: those of length 2h pair
    the names of length h at offset h, and the last step overlaps to reach ``size``."""
    names, have = _BYTE_NAMES[np.frombuffer(text, np.uint8)], 1
    while have < size:
        step = min(have, size - have)
        names, have = _pair(names[:len(names) - step], names[step:]), have + step
    return names


def _runs(text: bytes, size: int) -> tuple[np.ndarray, ...]:
    """Group the windows of ``size`` bytes by the core they share.

    The core of a window is its ``CORE``-byte substring with the smallest name, the leftmost on
    a tie.  Windows with their core at one position are neighbours and form a run.  Returns for
    each run the first window, the number of windows, the core's name and a name of the run's
    whole text.
    """
    cores, whole = _names(text, CORE), _names(text, size)
    span = size - CORE + 1
    # Position of each window's core: smallest over a power of two, overlapping to cover the span.
    at, have = np.arange(len(cores)), 1
    while have < span:
        step = min(have, span - have)
        left, right = at[:len(at) - step], at[step:]
        at, have = np.where(cores[right] < cores[left], right, left), have + step
    first = np.flatnonzero(np.concatenate(([True], at[1:] != at[:-1])))
    count = np.diff(np.append(first, len(at)))
    name = _pair(whole[first], whole[first + count - 1])
    return first, count, cores[at[first]], _pair(name, count.astype(np.uint64))


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))


def _run_rows(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for doc, text in zip(b.column("doc_id"), b.column("text")):
                text = text.as_py()
                if len(text) >= size:
                    first, count, core, name = _runs(text, size)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(first), doc.as_py())), pa.array(first), pa.array(count), _signed(core), _signed(name)],
                        ["doc_id", "start", "n", "core", "run"])
    return run


def _window_names(text: bytes, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Name of each window and 32 more bits, from the same two parts in reverse order."""
    half = 1 << (size - 1).bit_length() - 1
    names = _names(text, half)
    left, right = names[:len(text) - size + 1], names[size - half:]
    return _pair(left, right), (_pair(right, left) >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _window_rows(size: int):
    """Names of single windows, for the runs that a document lists.  Windows with a common core
    are dealt to ``PARTS`` parts by document, all others to part 0."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for doc, text, open_runs in zip(b.column("doc_id"), b.column("text"), b.column("open_runs")):
                doc, open_runs = doc.as_py(), open_runs.as_py()
                at = np.concatenate([np.arange(r["start"], r["start"] + r["n"]) for r in open_runs])
                part = np.repeat([1 + doc % PARTS if r["common"] else 0 for r in open_runs], [r["n"] for r in open_runs]).astype(np.int32)
                names, more = _window_names(text.as_py(), size)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), doc)), pa.array(at), _signed(names[at]), pa.array(more[at]), pa.array(part)],
                                                 ["doc_id", "start", "name", "more", "part"])
    return run


def _cut(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = []
            for doc, text, copy, spans in zip(*(b.column(c) for c in ("doc_id", "text", "is_copy", "spans"))):
                text, gone = np.frombuffer(text.as_py(), np.uint8), np.zeros(len(text.as_py()) + 1, np.int64)
                if copy.as_py() and len(text) >= size:
                    gone[0], gone[-1] = 1, -1
                for s in spans.as_py() or []:
                    gone[s["start"]] += 1
                    gone[s["start"] + s["n"] - 1 + size] -= 1
                gone = np.cumsum(gone)[:-1] > 0
                starts = int(np.count_nonzero(gone[1:] & ~gone[:-1]) + (len(gone) > 0 and gone[0]))
                rows.append((doc.as_py(), len(text), int(gone.sum()), starts, text[~gone].tobytes()))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])
    return run


def _common_cores(texts: DataFrame, size: int, share: int = 2000) -> DataFrame:
    """Cores of over one in ``share`` runs in every 64th text, so at most ``share`` rows.

    They only decide how rows are dealt to tasks, never which bytes are removed."""
    runs = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(64)) == 0).mapInArrow(_run_rows(size), "doc_id long, start long, n long, core long, run long")
    counts = stored(runs.groupBy("core").count(), "sampled_cores")
    total = counts.agg(F.sum("count")).first()[0] or 0
    return counts.where(F.col("count") > max(total // share, 50)).select("core", F.lit(True).alias("common"))


def remove_repeats(docs: DataFrame, min_bytes: int = MIN_BYTES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte covered by a ``min_bytes``-byte string that also starts earlier: in a
    document with a smaller id, or before in the same document.

    Strings are judged on the input, overlaps included, and never cross documents.  Returns
    ``doc_id, n_bytes, n_removed, n_spans`` (maximal removed runs) and ``kept`` (the remaining
    bytes), one row per input row.  Null text counts as empty; texts under ``min_bytes`` keep
    everything.  Ids must not repeat.

    Suffixes are ranked by prefix doubling.  Names stand for ranks: the name of a string pairs
    the names of its halves, and Spark sorts positions by name at growing lengths.

    1. Whole texts: later copies of a text go entirely.
    2. Each window of ``min_bytes`` bytes is filed under a ``CORE``-byte substring chosen by
       content.  Windows with one core form a run, and a run whose whole text occurs earlier is
       a repeat.  Cores that occur in one distinct run only are unique and drop out.
    3. Runs that share a core but differ are ranked again window by window.

    Runs and windows of very common cores are spread over ``PARTS`` tasks.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("text"))
    digests = stored(texts.select("doc_id", F.unhex(F.sha2("text", 256)).alias("digest")), "digests")
    firsts = digests.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).select("doc_id", F.lit(False).alias("is_copy"))
    firsts = stored(firsts, "first_texts")
    originals = texts.join(firsts.select("doc_id"), "doc_id", "left_semi")
    # Dealt by core and part, runs serve both windows below with one shuffle.
    runs = originals.mapInArrow(_run_rows(min_bytes), "doc_id long, start long, n long, core long, run long").join(
        F.broadcast(_common_cores(originals, min_bytes)), "core", "left").withColumn("common", F.col("common").isNotNull())
    runs = runs.withColumn("part", F.when(F.col("common"), 1 + F.pmod("doc_id", F.lit(PARTS))).otherwise(0).cast("int")).repartition("core", "part")
    first_in = lambda *key: F.row_number().over(Window.partitionBy(*key).orderBy("doc_id", "start"))
    placed = stored(runs.withColumn("copy", first_in("core", "part", "run") > 1)
                    .withColumn("distinct_runs", F.sum(F.when(F.col("copy"), 0).otherwise(1)).over(Window.partitionBy("core", "part")))
                    .where("copy or common or distinct_runs > 1"), "runs")
    # The first runs of the parts are compared once more across parts.
    openers = placed.where("common and not copy").withColumn("copy", first_in("core", "run") > 1)
    ranked = placed.where("copy or not common").unionByName(openers)
    lists = lambda df, name, *more: df.groupBy("doc_id").agg(F.collect_list(F.struct("start", "n", *more)).alias(name))
    windows = texts.join(lists(ranked.where("not copy"), "open_runs", "common"), "doc_id").mapInArrow(
        _window_rows(min_bytes), "doc_id long, start long, name long, more int, part int")
    placed = stored(windows.withColumn("place", first_in("name", "more", "part")).where("place > 1 or part > 0"), "placed_windows")
    across = placed.where("place = 1").withColumn("place", first_in("name", "more")).where("place > 1")
    again = placed.where("place > 1").unionByName(across)
    # Neighbouring repeated windows become one span, so a document's list stays short.
    order = Window.partitionBy("doc_id").orderBy("start")
    merged = (again.select("doc_id", "start", (F.col("start") - F.row_number().over(order)).alias("island"))
              .groupBy("doc_id", "island").agg(F.min("start").alias("start"), F.count("*").alias("n")).drop("island"))
    merged = stored(merged, "repeated_windows")
    spans = lists(ranked.where("copy").select("doc_id", "start", "n").union(merged), "spans")
    return (texts.join(firsts, "doc_id", "left").join(spans, "doc_id", "left")
            .select("doc_id", "text", F.coalesce("is_copy", F.lit(True)).alias("is_copy"), "spans")
            .mapInArrow(_cut(min_bytes), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every row of ``documents`` without its earlier repeated passages."""
    cut = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
