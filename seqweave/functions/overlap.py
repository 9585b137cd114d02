"""Overlap of read pairs (mate 2 already reverse-complemented) and the consensus of the
overlapping part; a small helper used inside Arrow batches."""

from __future__ import annotations

import numpy as np

from .banded import align_batch, encode

MATCH, MISMATCH, GAP_OPEN, GAP_EXTEND = 5, 4, 2, 17
MIN_SCORE = 50
MAX_ERRORS = 70
RUNNER_UP = 0.9
NO_QUALITY = "5"


def overlap_scores(s1: str, s2: str) -> np.ndarray:
    """Ungapped score of ``s2`` laid over the end of ``s1``, for every offset in ``s1``."""
    a, b = encode(s1), encode(s2)
    if not len(a) or not len(b):
        return np.zeros(len(a), np.int64)
    pairs = lambda x, y: np.correlate(x.astype(float), y.astype(float), "full")[len(b) - 1:]
    equal = sum(pairs(a == base, b == base) for base in range(4))
    known = pairs(a < 4, b < 4)
    both = np.minimum(len(b), len(a) - np.arange(len(a)))
    return np.rint(MATCH * equal - MISMATCH * (known - equal) - (both - known)).astype(np.int64)


def _refusal(hit: dict | None, s1: str, s2: str) -> str | None:
    """Why a pair can't be merged where its best local alignment lies, or None."""
    if hit is None or hit["score"] < MIN_SCORE:
        return "low_score"
    offset = hit["r_beg"] - hit["q_beg"]
    if offset < 0:
        return "overhang_left"
    if len(s1) - hit["r_end"] > len(s2) - hit["q_end"]:
        return "overhang_right"
    if hit["runner_up"] >= RUNNER_UP * hit["score"]:
        return "ambiguous"
    if "I" in hit["cigar"] or "D" in hit["cigar"]:
        return "gapped"
    scores = overlap_scores(s1, s2)
    best = int(scores.argmax())
    top = scores[best]
    if top < MIN_SCORE or best != offset:
        return "inconsistent"
    scores[best] = 0
    other = int(scores.argmax())
    # A shorter overlap is judged as if the bases that it leaves out had matched.
    shorter = max(other - best, 0)
    if scores[other] >= (MIN_SCORE if shorter else 1) and scores[other] + MATCH * shorter >= RUNNER_UP * top:
        return "tandem"
    return None


def _consensus(s1: str, q1: str, s2: str, q2: str, off: int):
    n = min(len(s1) - off, len(s2), len(q1) - off, len(q2))
    c1, v1, c2, v2 = (np.frombuffer(x.encode("latin-1"), np.uint8).astype(np.int16) for x in (s1[off:off + n], q1[off:off + n], s2[:n], q2[:n]))
    known = (c1 != ord("N")) & (c2 != ord("N"))
    differ = known & (c1 != c2)
    first = np.where(known, v1 > v2, c1 != ord("N"))
    low = np.minimum(v1, v2)[differ] - 33
    errors = np.where(low >= 3, low, 0.5).sum()
    v = np.where(differ, np.abs(v1 - v2) + 33, np.where(known, np.maximum(v1, v2), np.where(first, v1, v2)))
    text = lambda x: x.astype(np.uint8).tobytes().decode("latin-1")
    cut = len(s1) - off
    return s1[:off] + text(np.where(first, c1, c2)) + s2[cut:], q1[:off] + text(np.maximum(v, 2 + 33)) + q2[cut:], int(errors)


def merge_pairs(s1: list[str], q1: list[str | None], s2: list[str], q2: list[str | None]) -> list[tuple]:
    """(status, seq, qual, offset) of each pair: status is merged or the reason for refusing.

    The best local alignment of the mates, gaps allowed, must be the best ungapped overlap of
    the end of mate 1 with the start of mate 2.  Reasons, in this order: ``low_score``;
    ``overhang_left`` and ``overhang_right``, where a mate runs past the other's far end;
    ``ambiguous``, a second place nearly as good; ``gapped``; ``inconsistent``, the best overlap
    lies elsewhere; ``tandem``, an overlap of another length fits nearly as well; and
    ``too_many_errors``.  Missing qualities count as 20."""
    hits = align_batch(s2, s1, [-len(x) for x in s2], [len(x) for x in s1], MATCH, MISMATCH, GAP_OPEN, GAP_EXTEND, 0, 0)
    out = []
    for hit, a, qa, b, qb in zip(hits, s1, q1, s2, q2):
        offset = hit and hit["r_beg"] - hit["q_beg"]
        status, seq, qual = _refusal(hit, a, b), None, None
        if status is None:
            seq, qual, errors = _consensus(a, qa or NO_QUALITY * len(a), b, qb or NO_QUALITY * len(b), offset)
            status = "merged"
            if errors > MAX_ERRORS:
                status, seq, qual = "too_many_errors", None, None
        out.append((status, seq, qual, offset))
    return out
