"""Where alignments end, and regions that one long gap keeps apart."""

import random
from seqweave.operators import mem
from seqweave.plans import align_jobs
from test_rescue import READS, TURN, tables


def text(rng, n):
    return "".join(rng.choice("ACGT") for _ in range(n))


def test_a_long_deletion_gives_one_region(spark):
    rng = random.Random(3)
    contig = text(rng, 9000)
    read = contig[1000:3000] + contig[3150:5000]
    rows = [("f", i, "r", seq, "I" * len(seq), None) for i, seq in enumerate([read, read.translate(TURN)[::-1], contig[1000:3000] + contig[6000:8000]])]
    reads = spark.createDataFrame(rows, ", ".join(READS.split(", ")[:6]))
    regions = align_jobs.aligned_regions(reads, tables(spark, contig, 17), mem.LONG_READ).where("parent = -1").collect()
    spans = {i: sorted((r.rb, r.re) for r in regions if r.read_id == i) for i in range(3)}
    assert spans[0] == spans[1] == [(1000, 5000)]
    assert [round(x, -2) for s in spans[2] for x in s] == [1000, 3000, 6000, 8000]
