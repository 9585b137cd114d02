"""Worked cases of the formulas, on rows built by the tests."""

import pytest
from pyspark.sql import functions as F

from seqweave.operators import alignments as A
from seqweave.operators import reads as R
from seqweave.operators import mem as M
from seqweave.sources import sam


def test_trim_running_sum(spark):
    rows = [("p", 0, "A" * 50, "I" * 40 + "#" * 10, 33), ("p", 1, "A" * 50, "#" * 50, 33), ("p", 2, "A" * 30, "#" * 30, 33)]
    df = spark.createDataFrame(rows, "path string, read_id long, seq string, qual string, quality_offset int")
    got = {r.read_id: (r.length, r.clip_len) for r in R.trim_read_ends(df, 20).collect()}
    assert got == {0: (40, 10), 1: (35, 15), 2: (30, 0)}


def test_interleaved_pairs_left_to_right(spark):
    names = ["a", "a", "b", "c", "c", "c"]
    df = spark.createDataFrame([("f", i, n) for i, n in enumerate(names)], "path string, read_id long, name string")
    got = {r.read_id: (r.pair_id, r.mate) for r in R.split_interleaved(df).collect()}
    assert got == {0: (0, 1), 1: (0, 2), 2: (2, 0), 3: (3, 1), 4: (3, 2), 5: (5, 0)}


def test_ambiguous_runs_example(spark):
    from seqweave.operators.genome import ambiguous_runs
    df = spark.createDataFrame([("x", "c", 0, 0, "ACNN"), ("x", "c", 0, 4, "RRNT")],
                               "path string, contig string, corder int, start long, piece string")
    got = sorted((r.start, r.length, r.base) for r in ambiguous_runs(df).collect())
    assert got == [(2, 2, "N"), (4, 2, "R"), (6, 1, "N")]


def test_md_and_nm(spark):
    from seqweave.functions.cigar import cigar_ops
    df = spark.createDataFrame([("ACGAACTAC", "ACGTACGTAC", "6M1D3M"), ("ACGT", "GT", "2S2M")], "q string, r string, c string")
    got = [tuple(r) for r in df.select(A.nm_md(F.col("q"), F.col("r"), cigar_ops("c")).alias("x")).select("x.nm", "x.md").collect()]
    assert got[0] == (2, "3T2^G3")
    assert got[1] == (0, "2")


def test_span_metrics_example(spark):
    line = "r\t0\tchr1\t101\t60\t5S50M2D30M1I14M\t*\t0\t0\t*\t*\tNM:i:4"
    rec, _, _ = sam.parse_sam(spark.createDataFrame([("aln/x.sam", 0, line)], "path string, line_no long, line string"))
    r = A.span_metrics(rec).first()
    assert (r.ref_len, r.read_len, r.score, r.clip_left, r.ref_end) == (96, 100, 74, 5, 196)


def test_xa_expansion_example(spark):
    line = "r\t99\tchr1\t100\t60\t100M\t=\t300\t300\t" + "A" * 100 + "\t" + "I" * 100 + "\tXA:Z:chr2,-500,100M,1;"
    rec, _, _ = sam.parse_sam(spark.createDataFrame([("aln/x.sam", 0, line)], "path string, line_no long, line string"))
    alt = [r for r in A.split_xa(rec).collect() if r.alt_index == 1][0]
    assert (alt.flag, alt.rname, alt.pos, alt.mapq, alt.nm, alt.seq) == (369, "chr2", 500, 0, 1, "T" * 100)


def test_proper_pair_mate_fields(spark):
    lines = ["q\t65\tchr1\t101\t60\t100M\t*\t0\t0\t*\t*", "q\t145\tchr1\t301\t60\t100M\t*\t0\t0\t*\t*",
             "u\t73\tchr1\t501\t60\t100M\t*\t0\t0\t*\t*", "u\t133\t*\t0\t0\t*\t*\t0\t0\t*\t*"]
    df = spark.createDataFrame([("aln/x.sam", i, l) for i, l in enumerate(lines)], "path string, line_no long, line string")
    rec, _, _ = sam.parse_sam(df)
    got = {(r.qname, r.mate): (r.flag & 0x38, r.rnext, r.pnext, r.tlen, r.pos) for r in A.mate_fields(rec).collect()}
    assert got[("q", 1)] == (32, "=", 301, 300, 101)
    assert got[("q", 2)] == (16, "=", 101, -300, 301)
    assert got[("u", 2)][1:] == ("=", 501, 0, 501)
    assert got[("u", 1)][0] & 8 == 8


@pytest.mark.parametrize("sub,sub_n,expected", [(0, 0, 60), (95, 1, 10), (100, 1, 0)])
def test_mem_mapping_quality(spark, sub, sub_n, expected):
    df = spark.createDataFrame([(0, 100, 0, 100, 100, sub, sub_n, 0.0)],
                               "qb int, qe int, rb int, re int, score int, sub int, sub_n int, frac_rep double")
    assert df.select(M.mapping_quality().alias("q")).first().q == expected


def test_insert_quantiles(spark):
    df = spark.createDataFrame([("g", "FR", d) for d in range(1, 13)], "read_group string, orientation string, d int")
    r = A.insert_size_model(df).first()
    assert (r.p25, r.p50, r.p75, r.n) == (4, 7, 10, 12)
    assert r.failed is False


def test_genotype_prefers_the_pair_that_explains_each_contig(spark):
    from seqweave.operators.hla import call_genotypes
    # Made-up exon hits: allele X fits contig c1 exactly, allele Y fits contig c2 exactly.
    rows = []
    for allele, contig, cost in [("X", "c1", 0), ("X", "c2", 4), ("Y", "c1", 5), ("Y", "c2", 0), ("Z", "c1", 3), ("Z", "c2", 3)]:
        for exon in (2, 3):
            rows.append(("s", "G", allele, exon, contig, cost, 200, cost == 0))
    hits = spark.createDataFrame(rows, "sample string, gene string, allele string, exon int, contig string, cost int, "
                                       "aligned int, error_free boolean")
    top = call_genotypes(hits).where("rank = 1").collect()
    assert [(r.allele1, r.allele2, r.total_cost) for r in top] == [("X", "Y", 0)]


def test_merge_overlapping_pair():
    from seqweave.functions.overlap import merge_pairs
    merge_pair = lambda *pair: merge_pairs(*([x] for x in pair))[0]
    frag = "ACGTTGCAAGCTTACGGATCCATGCAAGGTTCAGTCCGATAGGCTTACGATCGGATACCATGACGTACG"  # made-up fragment
    r1, r2c = frag[:50], frag[20:]
    status, seq, qual, off = merge_pair(r1, "I" * 50, r2c, "5" * len(r2c))
    assert (status, seq, off) == ("merged", frag, 20)
    assert qual[:20] == "I" * 20 and qual[-5:] == "5" * 5
    assert merge_pair("ACGT" * 5, "I" * 20, "TTTTTTTTTTTTTTTTTTTT", "I" * 20)[0] == "low_score"
