"""Documents packed into training windows in their order, with little padding."""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqweave.llm.token_shards import load_encoding

BLOCK = 1 << 19
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
_TYPES = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]


def plan_windows(places: Sequence[int], penalties: Sequence[float], window: int, unpadded: Sequence[int] = ()) -> list[int]:
    """Cheapest cuts of a row of tokens into windows of at most ``window`` tokens.

    ``places`` are the ascending positions where a cut is allowed, the last one being the end,
    and ``penalties`` what each costs.  A window costs its padding up to ``window``; lengths in
    ``unpadded`` need none.  The cheapest start of a padded window is the one with the least
    cost plus position, which a monotone queue keeps at its head, so every place is looked at
    a bounded number of times.  No two neighbouring places may lie further apart than a window.
    """
    at, cost, back = [0, *places], [0.0], [0]
    queue, index = deque([0]), {0: 0}
    for j in range(1, len(at)):
        here = at[j]
        while here - at[queue[0]] > window:
            queue.popleft()
        start = queue[0]
        best = cost[start] + window - here + at[start]
        for size in unpadded:
            i = index.get(here - size)
            if i is not None and cost[i] < best:
                best, start = cost[i], i
        best += penalties[j - 1]
        cost.append(best)
        back.append(start)
        index[here] = j
        while queue and cost[queue[-1]] + at[queue[-1]] >= best + here:
            queue.pop()
        queue.append(j)
    cuts, j = [], len(at) - 1
    while j:
        cuts.append(at[j])
        j = back[j]
    return cuts[::-1]


def sentence_marks(encoding: tiktoken.Encoding) -> tuple[np.ndarray, np.ndarray]:
    """Per token id: whether its text can end a sentence or line, and whether it starts with white space."""
    texts = [b""] * encoding.n_vocab
    for text in encoding.token_byte_values():
        texts[encoding.encode_single_token(text)] = text
    closing = [t.endswith(b"\n") or t.rstrip(b"\"')]}").endswith((b".", b"!", b"?")) for t in texts]
    return np.array(closing), np.array([t[:1].isspace() for t in texts])


def _pack(ranks_file: str, window: int, end_token: int, at_sentence: float, inside: float, longest: int):
    unpadded = [1 << k for k in range(7, window.bit_length()) if 1 << k < window]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks_file)
        closing, spaced = sentence_marks(encoding)
        first_id, number = TaskContext.get().partitionId() << 33, 0
        # Tokens not yet written: their position in this partition's stream, the documents they
        # belong to as (id, position, tokens), and the places where they may be cut.
        base, held, docs, places, penalties = 0, [], deque(), [], []
        end = 0

        def add(doc, text: str) -> None:
            nonlocal end
            tokens = np.array([*encoding.encode_ordinary(text), end_token], "<u4")
            stops = np.flatnonzero(closing[tokens[:-1]] & spaced[tokens[1:]]) + 1
            edges = [0, *stops.tolist(), len(tokens)]
            for a, b in zip(edges, edges[1:]):
                for cut in range(a + longest, b, longest):
                    places.append(end + cut)
                    penalties.append(inside)
                places.append(end + b)
                penalties.append(at_sentence)
            penalties[-1] = 0.0
            held.append(tokens)
            docs.append((doc, end, len(tokens)))
            end += len(tokens)

        def write(final: bool) -> pa.RecordBatch | None:
            nonlocal base, number, held, places, penalties
            cuts = plan_windows([p - base for p in places], penalties, window, unpadded)
            if not final:
                del cuts[-2:]  # the last windows are planned again with what follows
            row = np.concatenate(held)
            data, rows, at = row.tobytes(), [], base
            for cut in cuts:
                stop, start = base + cut, at
                while at < stop:
                    doc, begin, size = docs[0]
                    upto = min(stop, begin + size)
                    rows.append((doc, at - begin, upto - at, data[4 * (at - base):4 * (upto - base)], size, first_id + number, at - start))
                    at = upto
                    if upto == begin + size:
                        docs.popleft()
                number += 1
            done = sum(p <= at for p in places)
            held, places, penalties = [row[at - base:]], places[done:], penalties[done:]
            base = at
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _TYPES)], schema=_SCHEMA) if rows else None

        for b in batches:
            for at in range(0, b.num_rows, 64):
                part = b.slice(at, 64)
                for doc, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                    add(doc, text)
                    if end - base >= BLOCK and (out := write(False)):
                        yield out
        if end > base and (out := write(True)):
            yield out
    return run


_SCHEMA = pa.schema([(field.split()[0], kind) for field, kind in zip(PIECES.split(", "), _TYPES)])


def pack_documents(docs: DataFrame, ranks_file: str, window: int = 1024, end_token: int = 0, at_sentence: float = 4.0,
                   inside: float = 24.0, longest: int = 64, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack every token of ``docs`` into sequences of at most ``window`` tokens, in table order.

    A document is its tokens and ``end_token``.  Cuts between documents are free, cuts between
    sentences cost as much as ``at_sentence`` tokens of padding and cuts inside a sentence
    ``inside``; these are allowed every ``longest`` tokens.  Dynamic programming
    (:func:`plan_windows`) finds the cuts with the least padding and penalties for about half a
    million tokens at a time.  Sequences as long as a power of two from 128 on need no padding.

    Nothing is shuffled: every input partition makes its own sequences, and a task holds one
    stretch of tokens and one document.  Returns one row per piece of a document: ``doc_id``,
    ``start`` (tokens of the document before it), ``length``, ``ids`` (little-endian 32-bit token
    ids), ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.  Null and empty texts
    still give their end token, repeated rows are packed as often as they come, an empty table
    gives no row.  ``ranks_file`` must be readable on every executor.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return texts.mapInArrow(_pack(ranks_file, window, end_token, at_sentence, inside, longest), PIECES)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack every row of ``documents`` into sequences of 1,024 tokens; the tokens of a piece are
    given by their checksum."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    packed = pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), ranks)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
