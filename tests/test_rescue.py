"""A mate without seeds is placed beside its partner by every paired aligner."""

import random
import types

import pytest
from seqweave.operators import genome as genomes
from seqweave.plans import align_jobs

READS = ("path string, read_id long, name string, seq string, qual string, read_group string, library string, "
         "pair_path string, pair_id long, mate int")
TURN = str.maketrans("ACGT", "TGCA")


@pytest.fixture(scope="module")
def contig():
    rng = random.Random(12)
    return "".join(rng.choice("ACGT") for _ in range(20000))


@pytest.fixture(scope="module")
def pairs(spark, contig):
    """Made-up pairs; the second mates of the last three differ in every eleventh base."""
    rng, rows, starts = random.Random(13), [], []
    for i in range(33):
        at, size = 200 + 550 * i, 300 + rng.randrange(-20, 20)
        first, second = contig[at:at + 100], contig[at + size - 100:at + size].translate(TURN)[::-1]
        if i >= 30:
            second = "".join(b.translate(str.maketrans("ACGT", "CGTA")) if j % 11 == 10 else b for j, b in enumerate(second))
        rows += [("f1", i, f"r{i}", first, "I" * 100, "rg", None, "f1", i, 1), ("f2", i, f"r{i}", second, "I" * 100, "rg", None, "f1", i, 2)]
        starts.append((at + 1, at + size - 99))
    return spark.createDataFrame(rows, READS), starts


def tables(spark, contig, k):
    rows = [("g", "main", 0, at, contig[at:at + 60]) for at in range(0, len(contig), 60)]
    tiles = genomes.tiles(spark.createDataFrame(rows, "path string, contig string, corder int, start long, piece string"))
    return types.SimpleNamespace(k=k, tiles=tiles, kmers=genomes.kmer_positions(tiles, k), alt=spark.createDataFrame([], "contig string, is_alt boolean"),
                                 lengths=spark.createDataFrame([("main", len(contig))], "contig string, clen int"))


@pytest.mark.parametrize("records, k", [(align_jobs.paired_records, 19), (align_jobs.sw_paired_records, 15)])
def test_mates_without_seeds_are_placed(spark, contig, pairs, records, k):
    reads, starts = pairs
    found = {(r.pair_id, r.mate): r for r in records(reads, tables(spark, contig, k)).where("kind in ('primary', 'unmapped')").collect()}
    assert len(found) == 2 * len(starts)
    for i, (one, two) in enumerate(starts):
        a, b = found[i, 1], found[i, 2]
        clip = int(b.cigar.split("S")[0]) if "S" in b.cigar[:3] else 0
        assert (a.pos, b.pos - clip, a.flag, b.flag) == (one, two, 99, 147)
        assert a.tlen == -b.tlen and b.mapq > 0
