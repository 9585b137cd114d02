"""Token sequences in training order, as fixed-stride binary shards."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from seqweave.llm.storage import shared_path, stored

SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
ROW_END = "\u0000\u0000"


def load_encoding(ranks_file: str) -> tiktoken.Encoding:
    """Byte-level encoding from a file of base64 tokens and ranks."""
    with open(ranks_file, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in f)}
    return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def permuted(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """Keyed permutation of ``range(size)``: a four-round Feistel network over the smallest even
    number of bits that holds ``size``, repeated for values that fall outside until they are back."""
    half = np.uint64(max(1, ((size - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    out = index.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & mask
        for r in range(4):
            mixed = (right + np.uint64((key * 4 + r + 1) * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
            left, right = right, left ^ ((mixed ^ (mixed >> np.uint64(32))) & mask)
        out[todo] = left << half | right
        todo = todo[out[todo] >= size]
    return out.astype(np.int64)


def _pack(ranks_file: str, length: int, end_token: int):
    names = ["part", "number", "doc_ids", "n_tokens", "tokens"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, part, number = load_encoding(ranks_file), TaskContext.get().partitionId(), 0
        held, ids = np.empty(0, "<u2"), []  # tokens not yet written, and (document, tokens left) behind them

        def take(n: int) -> tuple:
            nonlocal held, ids, number
            row, left, inside = held[:n], n, []
            while left:
                doc, has = ids[0]
                inside.append(doc)
                ids[0] = (doc, has - left)
                left -= min(left, has)
                if ids[0][1] <= 0:
                    ids.pop(0)
            held, number = held[n:], number + 1
            return part, number - 1, inside, n, np.pad(row, (0, length - n), constant_values=end_token).tobytes()

        def pack(rows: list[tuple]) -> pa.RecordBatch:
            types = (pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.int32(), pa.binary())
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        for b in batches:
            for at in range(0, b.num_rows, 256):
                chunk, parts = b.slice(at, 256), [held]
                for doc, text in zip(chunk.column("doc_id").to_pylist(), chunk.column("text").to_pylist()):
                    tokens = np.array([*encoding.encode_ordinary(text), end_token], "<u2")
                    parts.append(tokens)
                    ids.append((doc, len(tokens)))
                held = np.concatenate(parts)
                if rows := [take(length) for _ in range(len(held) // length)]:
                    yield pack(rows)
        if len(held):
            yield pack([take(len(held))])
    return run


@F.pandas_udf(BinaryType())
def _packed(rows: pd.Series) -> pd.Series:
    return rows.map(lambda row: pa.compress(row, "zstd", asbytes=True))


def _unpacked(size: int):
    @F.pandas_udf(BinaryType())
    def run(rows: pd.Series) -> pd.Series:
        return rows.map(lambda row: pa.decompress(row, size, "zstd", asbytes=True))
    return run


def write_shards(docs: DataFrame, path: str, ranks_file: str, length: int = 2048, shard_rows: int = 8192, key: int = 1,
                 end_token: int = 50256, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise ``docs``, cut the tokens into sequences and write them in a keyed random order.

    Documents follow each other, each closed by ``end_token``, in sequences of ``length``
    tokens; only the last sequence of an input partition is filled up with ``end_token``.  A
    Feistel permutation gives sequence ``i`` of ``n`` its slot.  Shard ``s`` holds the slots from
    ``s * shard_rows`` on, in order, below ``path/shard=s``.  A row is ``length`` little-endian
    16-bit tokens and a closing zero, so slot ``k`` starts at byte
    ``(k % shard_rows) * (length + 1) * 2`` and a reader can resume anywhere.

    Returns one row per sequence: ``slot, shard, offset`` (bytes), ``n_tokens`` without filling,
    and ``doc_ids``.  Null and empty texts still give their end token; repeated rows are written
    as often as they come; an empty table gives no shard.  ``ranks_file`` must be readable on
    every executor and its ids below 65,536.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = stored(texts.mapInArrow(_pack(ranks_file, length, end_token),
                                   "part int, number long, doc_ids array<long>, n_tokens int, tokens binary"), "sequences")
    # One row per input partition, so a single task can add them up; written first, so that its known size decides the join.
    parts = rows.groupBy("part").agg(F.count("*").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    firsts = stored(parts.select("part", before.alias("first")), "part_offsets")
    total = rows.count()

    @F.pandas_udf("long")
    def slot_of(index: pd.Series) -> pd.Series:
        return pd.Series(permuted(index.to_numpy(), total, key))

    placed = (rows.join(firsts, "part")
              .withColumn("slot", slot_of(F.col("first") + F.col("number")))
              .withColumn("shard", F.expr(f"slot div {shard_rows}")))
    shards = max(1, -(-total // shard_rows))
    # Sequences are the bulk of the data; compressed one by one they take a sixth less room in the shuffle.
    (placed.select("shard", "slot", _packed("tokens").alias("tokens")).repartitionByRange(shards, "shard")
     .withColumn("tokens", _unpacked(2 * length)("tokens")).sortWithinPartitions("shard", "slot")
     .select("shard", F.col("tokens").cast("string").alias("value"))
     .write.partitionBy("shard").option("lineSep", ROW_END).text(path))
    return placed.select("slot", "shard", (F.pmod("slot", F.lit(shard_rows)) * (length + 1) * 2).alias("offset"), "n_tokens", "doc_ids")


def read_rows(shard: bytes, length: int) -> np.ndarray:
    """Token matrix of a shard's bytes, or of any stretch of whole rows."""
    return np.frombuffer(shard, "<u2").reshape(-1, length + 1)[:, :length]


def training_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write every row of ``documents`` as training shards and return where each sequence lies."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return write_shards(spark.read.parquet(f"{folder}/documents.parquet"), shared_path(spark, "shards"), ranks)
