"""Choosing among a read's chains and regions, and placing reads of known origin."""

import os
import random
import types

import pytest

from seqweave.operators import  mem
from seqweave.operators import genome as genomes
from seqweave.plans import align_jobs, sam_jobs

KEY = "path string, read_id long, "


def test_primary_marking_with_alt_regions(spark):
    # One read: a main hit with two near copies, a better ALT hit over it, and a separate second part.
    rows = [(1, 90, 0, 100, False), (2, 88, 0, 100, False), (3, 60, 0, 90, False), (4, 95, 0, 100, True), (5, 40, 100, 150, False), (6, 41, 100, 150, True)]
    data = [("f", 1, c, s, a, b, x, "c", c * 1000, False) for c, s, a, b, x in rows] + [("f", 2, 9, 50, 0, 50, True, "c", 5, False)]
    regions = spark.createDataFrame(data, KEY + "chain_id int, score int, qb int, qe int, is_alt boolean, contig string, rb int, is_rev boolean")
    got = {r.chain_id: (r.parent, r.sub, r.sub_n, r.alt_sub, r["rank"]) for r in mem.mark_primary(regions).collect()}
    assert got == {1: (-1, 88, 1, 95, 0), 2: (1, 0, 0, 95, 1), 3: (1, 0, 0, 95, 2), 5: (-1, 0, 0, 41, 3),
                   4: (1, 90, 2, 0, 4), 6: (5, 40, 1, 0, 5), 9: (-1, 0, 0, 0, 0)}


def test_reads_return_to_their_origin(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    bands = align_jobs.mem_placement_accuracy(spark, folder).collect()
    assert [r.band for r in sorted(bands, key=lambda r: align_jobs.MAPQ_BANDS.index(r.band))] == align_jobs.MAPQ_BANDS
    assert sum(r.n_reads for r in bands) == spark.read.parquet(f"{folder}/read_truth.parquet").count()
    sure = [r for r in bands if r.band in ("30-39", "40-49", "50-59", "60")]
    assert sum(r.n_right for r in sure) >= 0.98 * sum(r.n_reads for r in sure) > 0


@pytest.fixture(scope="module")
def genome(spark):
    """A made-up genome: ``main`` with one stretch of 600 bases twice, and an ALT contig."""
    rng = random.Random(5)
    text = lambda n: "".join(rng.choice("ACGT") for _ in range(n))
    repeat = text(600)
    main, alt_seq = text(6000) + repeat + text(6000) + repeat + text(6000), text(3000)
    rows = [("g", c, i, at, seq[at:at + 60]) for i, (c, seq) in enumerate([("main", main), ("extra", alt_seq)]) for at in range(0, len(seq), 60)]
    tiles = genomes.tiles(spark.createDataFrame(rows, "path string, contig string, corder int, start long, piece string"))
    return {"main": main, "extra": alt_seq}, types.SimpleNamespace(
        k=19, tiles=tiles, kmers=genomes.kmer_positions(tiles, 19),
        lengths=spark.createDataFrame([("main", len(main)), ("extra", len(alt_seq))], "contig string, clen int"),
        alt=spark.createDataFrame([("extra", True)], "contig string, is_alt boolean"))


def test_pairs_settle_repeats_and_alt_contigs(spark, genome):
    texts, tables = genome
    rng = random.Random(6)
    # Unique pairs for the insert-size model, then one with its second mate in the repeat's later copy, one on the ALT contig.
    starts = [("main", 100 + 250 * i, 300 + rng.randrange(-20, 20)) for i in range(20)] + [("main", 12500, 300), ("main", 12450, 310), ("extra", 1000, 300)]
    swap = str.maketrans("ACGT", "TGCA")
    rows = []
    for i, (contig, at, size) in enumerate(starts):
        whole = texts[contig][at:at + size]
        for mate, seq in ((1, whole[:100]), (2, whole[-100:].translate(swap)[::-1])):
            rows.append(("f", 2 * i + mate, f"r{i}", seq, "I" * 100, None, None, "f", i, mate))
    # A split read: two distant halves, the first of them beside its mate.
    rows += [("f", 900, "split", texts["main"][3000:3080] + texts["main"][16000:16070], "I" * 150, None, None, "f", 99, 1),
             ("f", 901, "split", texts["main"][3200:3300].translate(swap)[::-1], "I" * 100, None, None, "f", 99, 2)]
    reads = spark.createDataFrame(rows, KEY + "name string, seq string, qual string, read_group string, library string, pair_path string, pair_id long, mate int")
    sam = align_jobs.paired_records(reads, tables).select("qname", "flag", "rname", "pos", "mapq", "kind", "tags").collect()
    first = {(r.qname, r.flag & 0xC0): r for r in sam if r.kind == "primary"}
    assert len(first) == 2 * len(starts) + 2 and all(r.flag & 2 for r in first.values())
    for i, (contig, at, size) in enumerate(starts):
        assert [(r.rname, r.pos) for r in (first[f"r{i}", 64], first[f"r{i}", 128])] == [(contig, at + 1), (contig, at + size - 99)]
    assert 0 < first["r20", 128].mapq <= 40 and "XA" in first["r20", 128].tags
    assert [r.pos for r in sam if r.kind == "supplementary"] == [16001]


def test_near_copies_lower_the_mapping_quality(spark, genome):
    texts, tables = genome
    read = texts["main"][6200:6300]
    # The second copy of the stretch with one base changed: the read still fits the first copy best.
    at = 12600 + 250
    other = texts["main"][:at] + ("A" if texts["main"][at] != "A" else "C") + texts["main"][at + 1:]
    rows = [("g", "main", 0, i, other[i:i + 60]) for i in range(0, len(other), 60)]
    tiles = genomes.tiles(spark.createDataFrame(rows, "path string, contig string, corder int, start long, piece string"))
    near = types.SimpleNamespace(**{**vars(tables), "tiles": tiles, "kmers": genomes.kmer_positions(tiles, 19)})
    reads = spark.createDataFrame([("f", 1, "r", read, "I" * 100, None)], KEY + "name string, seq string, qual string, read_group string")
    row = align_jobs.mem_records(reads, near).first()
    assert row.pos == 6201 and row.mapq < 40 and row.tags["XA"].count(";") == 1


def test_every_copy_of_a_long_repeat_is_tried(spark):
    # A made-up contig with 560 copies of 70 bases, each followed by bases of its own.
    rng = random.Random(8)
    text = lambda n: "".join(rng.choice("ACGT") for _ in range(n))
    unit = text(70)
    main = text(3000) + "".join(unit + text(60) for _ in range(560)) + text(3000)
    rows = [("g", "main", 0, i, main[i:i + 60]) for i in range(0, len(main), 60)]
    tiles = genomes.tiles(spark.createDataFrame(rows, "path string, contig string, corder int, start long, piece string"))
    tables = types.SimpleNamespace(k=19, tiles=tiles, kmers=genomes.kmer_positions(tiles, 19), lengths=spark.createDataFrame([("main", len(main))], "contig string, clen int"),
                                   alt=spark.createDataFrame([], "contig string, is_alt boolean"))
    reads = spark.createDataFrame([("f", 1, "r", unit, "I" * 70, None)], KEY + "name string, seq string, qual string, read_group string")
    places = {r.rb for r in align_jobs.aligned_regions(reads, tables).select("rb").collect()}
    assert places == {3000 + 130 * i for i in range(560)}


def test_long_lists_of_alternative_hits_are_kept(spark):
    rows = [("f", read, i, -1 if i == 0 else 0, "x", False, 10 * i, 50, "50M", 0, i, read == 2 and i > 0) for read, n in ((1, 7), (2, 251)) for i in range(n)]
    marked = spark.createDataFrame(rows, KEY + "chain_id int, parent int, contig string, is_rev boolean, rb int, score int, cigar string, nm int, `rank` int, is_alt boolean")
    count = lambda o: {r.read_id: r.xa.count(";") for r in mem.alternative_tags(marked, o).collect()}
    assert count(mem.MemOptions()) == {1: 6, 2: 250}
    assert count(mem.MemOptions(max_xa=5)) == {2: 250} and count(mem.MemOptions(max_xa_alt=200)) == {1: 6}


def test_alt_adjustment_returns_every_record(spark, tmp_path):
    # Made-up records; the first has 1,100 further hits on an ALT contig that lies over its own place.
    row = lambda name, flag, pos, *tags: "\t".join([name, str(flag), "chr1" if pos else "*", str(pos), "30", "100M" if pos else "*", "*", "0", "0", "A" * 100, "I" * 100, *tags])
    far = "".join(f"alt1,+{i + 1},100M,0;" for i in range(1100))
    sam = [row("a", 0, 501, "NM:i:0", "XA:Z:" + far), row("b", 4, 0), row("a", 256, 9001), row("a", 2048, 8001), row("c", 16, 7001)]
    spark.createDataFrame([("aln/x.sam", i, line) for i, line in enumerate(sam)], "path string, line_no long, line string").write.parquet(f"{tmp_path}/sam_lines.parquet")
    spark.createDataFrame([(0, "alt1\t0\tchr1\t501\t60\t3000M\t*\t0\t0\t*\t*\tNM:i:0")], "line_no long, line string").write.parquet(f"{tmp_path}/alt_map_lines.parquet")
    got = sam_jobs.adjust_alt_mapq(spark, str(tmp_path)).collect()
    assert {r.line_no: (r.flag, r.om) for r in got if r.alt_index == 0} == {0: (0, 30), 1: (4, None), 2: (256, None), 3: (2048, None), 4: (16, 30)}
    assert sorted(r.alt_index for r in got if r.alt_index) == list(range(1, 1101)) and len(got) == 1105
