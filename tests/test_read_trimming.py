"""Quality trimming of read ends."""

import random

import pytest
from pyspark.sql import functions as F

from seqweave.operators.reads import trim_read_ends


def walked(scores, q=20):
    """The running-sum rule, base by base."""
    total, most, kept = 0, 0, len(scores)
    for at in range(len(scores) - 1, 34, -1):
        total += q - scores[at]
        if total < 0:
            break
        if total > most:
            most, kept = total, at
    return kept


@pytest.mark.parametrize("offset", [33, 64])
def test_trimming_equals_a_walk_from_the_end(spark, offset):
    rng = random.Random(offset)
    scores = [[rng.choice([2, 10, 19, 20, 21, 40]) for _ in range(n)] for n in (0, 1, 35, 36, 37, *range(40, 140))]
    rows = [("reads.fq", i, "A" * len(s), "".join(chr(x + offset) for x in s), offset) for i, s in enumerate(scores)]
    reads = spark.createDataFrame([*rows, ("reads.fq", 999, "ACGT", None, None)], "path string, read_id long, seq string, qual string, quality_offset int")
    got = {r.read_id: (r.length, r.clip_len) for r in trim_read_ends(reads).collect()}
    assert got.pop(999) == (None, None)
    assert got == {i: (walked(s), len(s) - walked(s)) for i, s in enumerate(scores)}


def test_carried_columns_need_no_second_pass_over_the_reads(spark):
    reads = spark.createDataFrame([("reads.fq", 1, "A" * 50, "I" * 40 + "#" * 10, 33)], "path string, read_id long, seq string, qual string, quality_offset int")
    trimmed = trim_read_ends(reads, carry=("seq",))
    assert trimmed.select("length", "clip_len", F.length("seq")).first()[:] == (40, 10, 50)
    assert "Join" not in trimmed._jdf.queryExecution().executedPlan().toString()
