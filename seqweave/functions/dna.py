"""Column expressions over DNA strings and qualities, and the k-mers of a column of strings."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Complement pairs of the IUPAC alphabet, upper and lower case: A-T, C-G, R-Y, K-M,
# B-V, D-H; S, W and N are their own complements.
IUPAC_FROM = "ACGTRYKMBVDHSWNacgtrykmbvdhswn"
IUPAC_TO = "TGCAYRMKVBHDSWNtgcayrmkvbhdswn"

# Base codes of a k-mer: A=0, C=1, G=2, T=3.
BASE_DIGITS = ("ACGT", "0123")


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def reverse_complement(seq) -> Column:
    """Reverse complement keeping case; IUPAC codes complemented, others unchanged."""
    return F.reverse(F.translate(col(seq), IUPAC_FROM, IUPAC_TO))


def fold_bases(seq) -> Column:
    """Upper-case and turn every letter other than A, C, G, T into N."""
    return F.regexp_replace(F.upper(col(seq)), "[^ACGT]", "N")


def kmer_code(sub) -> Column:
    """Base-4 number of an ACGT string (first base most significant), as a long."""
    return F.conv(F.translate(col(sub), *BASE_DIGITS), 4, 10).cast("long")


BASES_AT_ONCE = 1 << 20


def kmers_of(seqs: list[str], k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every k-mer made only of A, C, G, T: number of its string, 0-based offset and :func:`kmer_code`."""
    text = np.frombuffer("N".join([*seqs, ""]).encode("ascii", "replace"), np.uint8)
    digit = np.full(256, -1, np.int64)
    digit[np.frombuffer(BASE_DIGITS[0].encode(), np.uint8)] = range(4)
    base = digit[text]
    n = max(len(base) - k + 1, 0)
    code = np.zeros(n, np.int64)
    for i in range(k):
        code = code * 4 + base[i:i + n]
    unknown = np.concatenate([[0], np.cumsum(base < 0)])
    at = np.flatnonzero(unknown[k:k + n] == unknown[:n])  # the N between two strings also ends a k-mer
    starts = np.cumsum([0, *(len(s) + 1 for s in seqs)])
    owner = np.searchsorted(starts, at, "right") - 1
    return owner, at - starts[owner], code[at]


def turned_codes(codes: np.ndarray, k: int) -> np.ndarray:
    """:func:`kmer_code` of every k-mer's reverse complement."""
    turned, rest = np.zeros_like(codes), codes.copy()
    for _ in range(k):
        turned = turned * 4 + 3 - (rest & 3)
        rest >>= 2
    return turned


def explode_kmers(df: DataFrame, k: int, keep: list[str], step: int = 1, strandless: bool = False) -> DataFrame:
    """Columns ``keep``, ``at`` and ``kmer`` for every k-mer (:func:`kmers_of`) of the column ``seq``
    that starts at a multiple of ``step``.

    ``strandless``: a k-mer and its reverse complement get the smaller of their codes, and ``turned``
    tells whether it is the latter's."""
    kept = df.where(F.length("seq") >= k).select(*keep, "seq")
    extra = [F.lit(False).alias("turned")] if strandless else []
    schema = kept.select(*keep, F.lit(0).alias("at"), F.lit(0).cast("long").alias("kmer"), *extra).schema

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seqs = batch.column(len(keep)).to_pylist()
            size = max(1, BASES_AT_ONCE // max(map(len, seqs), default=1))
            for i in range(0, len(seqs), size):
                owner, at, code = kmers_of(seqs[i:i + size], k)
                if step > 1:
                    owner, at, code = (x[at % step == 0] for x in (owner, at, code))
                flags = []
                if strandless:
                    other = turned_codes(code, k)
                    flags, code = [pa.array(other < code)], np.minimum(code, other)
                rows = pa.array(owner + i)
                yield pa.RecordBatch.from_arrays([*(batch.column(c).take(rows) for c in range(len(keep))), pa.array(at.astype(np.int32)), pa.array(code), *flags],
                                                 names=schema.names)

    return kept.mapInArrow(cut, schema)


def equal_runs(left: list[str], right: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of equal bases A, C, G, T in pairs of strings laid side by side: number of the
    pair, 0-based start and length."""
    sizes = [min(len(a), len(b)) for a, b in zip(left, right)]
    a, b = (np.frombuffer("N".join(["", *(s[:n] for s, n in zip(side, sizes)), ""]).encode("ascii", "replace"), np.uint8) for side in (left, right))
    known = np.zeros(256, bool)
    known[np.frombuffer(BASE_DIGITS[0].encode(), np.uint8)] = True
    edges = np.flatnonzero(np.diff(((a == b) & known[a]).astype(np.int8)))
    begin, end = edges[::2] + 1, edges[1::2] + 1
    starts = np.cumsum([1, *(n + 1 for n in sizes)])
    owner = np.searchsorted(starts, begin, "right") - 1
    return owner, begin - starts[owner], end - begin


def is_acgt(sub) -> Column:
    return col(sub).rlike("^[ACGT]+$")


def phred64_to_33(qual) -> Column:
    """Lower every quality character code by 31 (Phred+64 to Phred+33)."""
    return F.array_join(F.transform(F.split(col(qual), ""), lambda ch: F.char(F.ascii(ch) - 31)), "")


def quality_values(qual) -> Column:
    """Array of Phred scores of a Phred+33 quality string."""
    return F.transform(F.split(col(qual), ""), lambda ch: F.ascii(ch) - 33)
