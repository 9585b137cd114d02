"""Genotypes from perfect alleles replace the first result only where they explain a sample better."""

import pytest

from seqweave.operators.hla import call_genotypes, choose_genotypes

HITS = "sample string, gene string, allele string, exon int, contig string, cost int, aligned int, error_free boolean"


@pytest.mark.parametrize("stray_length, want", [(60, ("X", "Y", 0)), (400, ("X", "Z", 6))])
def test_second_run_drops_a_stray_contig(spark, stray_length, want):
    # Made-up hits: X and Y fit their contigs exactly; a third, faulty contig is closest to Z.
    costs = {"c1": {"X": 0, "Y": 5, "Z": 5}, "c2": {"X": 5, "Y": 0, "Z": 2}, "stray": {"X": 6, "Y": 6, "Z": 1}}
    rows = [("s", "G", allele, exon, contig, cost, stray_length if contig == "stray" else 200, cost == 0)
            for contig, alleles in costs.items() for allele, cost in alleles.items() for exon in (2, 3)]
    hits = spark.createDataFrame(rows, HITS)
    best = lambda calls: [(r.allele1, r.allele2, r.total_cost) for r in calls.where("rank = 1").collect()]
    assert best(call_genotypes(hits)) == [("X", "Z", 6)]
    assert best(choose_genotypes(hits)) == [want]


def test_no_hits(spark):
    assert choose_genotypes(spark.createDataFrame([], HITS)).count() == 0
