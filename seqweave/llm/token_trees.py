"""Token counts that follow edits without counting whole documents again."""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqweave.llm.token_shards import load_encoding

LEAF = 512
#: A space between a visible character and a letter always starts a new pre-token.
_CUT = re.compile(r"(?<=\S) (?=[^\W\d_])")


def _cuts(text: str, start: int, stop: int) -> list[int]:
    """Ends of the leaves of ``text[start:stop]``: the first safe cut after every ``LEAF`` characters."""
    ends = []
    while stop - start > LEAF and (found := _CUT.search(text, start + LEAF, min(stop + 1, len(text)))) and found.start() < stop:
        start = found.start()
        ends.append(start)
    return [*ends, stop] if stop > start else ends


def _sums(leaves: list[int]) -> list[int]:
    """Segment tree as an array: node ``i`` sums nodes ``2i`` and ``2i + 1``, leaves come last."""
    size = 1 << max(len(leaves) - 1, 0).bit_length()
    tree = [0] * size + leaves + [0] * (size - len(leaves))
    for i in range(size - 1, 0, -1):
        tree[i] = tree[2 * i] + tree[2 * i + 1]
    return tree


def build(text: str, count) -> tuple[list[int], list[int]]:
    """Leaf ends and segment tree of a text; ``count`` gives the tokens of a piece."""
    ends = _cuts(text, 0, len(text))
    return ends, _sums([count(text[a:b]) for a, b in zip([0, *ends], ends)])


def edit(text: str, ends: list[int], tree: list[int], start: int, stop: int, new: str, count) -> tuple[str, list[int], list[int], int]:
    """Replace ``text[start:stop]`` by ``new`` and count only the leaves around it again.

    A leaf border holds as long as the characters on both sides of its space stay, so the
    region to count reaches one character past the edit on either side.  Sums above changed
    leaves are renewed; only a changed number of leaves rebuilds the tree.  Returns the text,
    ends and tree afterwards and the number of characters counted.
    """
    start, stop = min(max(start, 0), len(text)), min(max(stop, start, 0), len(text))
    changed = text[:start] + new + text[stop:]
    grown = len(changed) - len(text)
    first = bisect_left(ends, start - 1)  # leaves before this one end clear of the edit
    last = bisect_right(ends, stop)  # the leaf that holds the character after it
    if first and ends[first - 1] + 1 >= start:
        first -= 1
    begin = ends[first - 1] if first else 0
    finish = ends[last] + grown if last < len(ends) else len(changed)
    fresh = _cuts(changed, begin, finish)
    counts = [count(changed[a:b]) for a, b in zip([begin, *fresh], fresh)]
    after = [e + grown for e in ends[last + 1:]]
    size = len(tree) // 2
    if len(fresh) == len(ends[first:last + 1]):
        tree = list(tree)
        tree[size + first:size + first + len(fresh)] = counts
        low, high = (size + first) // 2, (size + first + max(len(fresh), 1) - 1) // 2
        while low:
            for i in range(low, high + 1):
                tree[i] = tree[2 * i] + tree[2 * i + 1]
            low, high = low // 2, high // 2
    else:
        leaves = tree[size:size + len(ends)]
        tree = _sums(leaves[:first] + counts + leaves[last + 1:])
    return changed, ends[:first] + fresh + after, tree, finish - begin


def total(tree: list[int]) -> int:
    return tree[1] if len(tree) > 1 else 0


def _counter(ranks_file: str):
    encoding = load_encoding(ranks_file)
    return lambda piece: len(encoding.encode_ordinary(piece))


_INTS = pa.list_(pa.int32())


def count_tokens(docs: DataFrame, ranks_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Count the tokens of every document and keep the segment tree of the counts.

    Returns ``doc_id, text, ends, tree, tokens``, one row per input row.  Null text becomes
    empty text with no leaves and zero tokens.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _counter(ranks_file)
        for b in batches:
            built = [build(t, count) for t in b.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"), b.column("text"), pa.array([x[0] for x in built], _INTS), pa.array([x[1] for x in built], _INTS),
                 pa.array([total(x[1]) for x in built], pa.int64())], ["doc_id", "text", "ends", "tree", "tokens"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).mapInArrow(
        run, "doc_id long, text string, ends array<int>, tree array<int>, tokens long")


def apply_edits(counted: DataFrame, ranks_file: str) -> DataFrame:
    """Apply each document's edits and bring its token count up to date.

    ``counted`` is the output of :func:`count_tokens` with a further column ``edits``: an array
    of ``struct<start int, stop int, new string>``, applied in order, each to the text that the
    one before left.  Positions count characters and are clipped to the text; a null ``new``
    deletes.  Documents with null or no edits stay as they are.

    Returns the same columns without ``edits``, and ``recounted``, the characters encoded again.
    """
    names = ["doc_id", "text", "ends", "tree", "tokens", "recounted"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _counter(ranks_file)
        for b in batches:
            rows = []
            for doc, text, ends, tree, edits in zip(*(b.column(c).to_pylist() for c in ("doc_id", "text", "ends", "tree", "edits"))):
                again = 0
                for e in edits or []:
                    text, ends, tree, n = edit(text, ends, tree, e["start"], e["stop"], e["new"] or "", count)
                    again += n
                rows.append((doc, text, ends, tree, total(tree), again))
            if rows:
                types = (pa.int64(), pa.string(), _INTS, _INTS, pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return counted.select("doc_id", "text", "ends", "tree", "edits").mapInArrow(
        run, "doc_id long, text string, ends array<int>, tree array<int>, tokens long, recounted long")
