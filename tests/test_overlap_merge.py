"""Each reason for refusing to merge a read pair, on made-up fragments."""

import random
import tracemalloc

import pytest

from seqweave.functions.overlap import MATCH, MISMATCH, merge_pairs, overlap_scores

RNG = random.Random(5)
DNA = "".join(RNG.choice("ACGT") for _ in range(600))
UNIT = DNA[300:312]


def changed(seq, places):
    return "".join("ACGT"["CATG".index(c)] if i in places else c for i, c in enumerate(seq))


CASES = {
    "merged": (DNA[:100], DNA[60:160]),
    "low_score": (DNA[:100], DNA[200:300]),
    "overhang_left": (DNA[50:150], DNA[:100]),
    "overhang_right": (DNA[:100], DNA[30:70]),
    "ambiguous": (DNA[:40] + DNA[400:430] + DNA[500:530] + DNA[400:430], DNA[400:430] + DNA[200:270]),
    "gapped": (DNA[:100], DNA[20:60] + DNA[62:160]),
    # The overlap agrees only in its last part, behind bases that rule out an end-to-end fit.
    "inconsistent": (DNA[:100], DNA[200:240] + DNA[80:160]),
    "tandem": (DNA[:40] + UNIT * 5, UNIT * 5 + DNA[200:240]),
    "too_many_errors": (DNA[:100], changed(DNA[10:110], {15, 40, 65})),
}


@pytest.mark.parametrize("status", CASES)
def test_status(status):
    one, two = CASES[status]
    [(got, seq, qual, offset)] = merge_pairs([one], ["I" * len(one)], [two], ["I" * len(two)])
    assert got == status
    if status == "merged":
        assert (seq, len(qual), offset) == (DNA[:160], 160, 60)
    else:
        assert seq is None and qual is None


def test_batch_with_empty_reads_and_missing_qualities():
    got = merge_pairs(["", DNA[:50], DNA[:50]], [None] * 3, [DNA[:50], "", DNA[20:70]], [None] * 3)
    assert [x[0] for x in got] == ["low_score", "low_score", "merged"]
    assert got[2][1:3] == (DNA[:70], "5" * 70)


def test_overlap_scores_equal_a_count_of_bases():
    rng = random.Random(3)
    one, two = ("".join(rng.choices("ACGTN", k=n)) for n in (60, 35))
    score = lambda a, b: -1 if "N" in (a, b) else MATCH if a == b else -MISMATCH
    assert overlap_scores(one, two).tolist() == [sum(map(score, one[i:], two)) for i in range(60)]


def test_matrices_of_short_reads_stay_small():
    one, two = [DNA[:100]] * 200, [DNA[60:160]] * 200
    tracemalloc.start()
    merge_pairs(one, [None] * 200, two, [None] * 200)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 6 * 200 * 100 * 224  # bytes, pairs, rows and diagonals
