"""Seeding: frequent k-mers split over parts, and the scan for short rare seeds."""

import random

from pyspark.sql import functions as F

from seqweave.functions.dna import explode_kmers
from seqweave.operators import genome as genomes
from seqweave.operators import mem, seeds


def test_frequent_kmers_are_spread_and_nothing_is_lost(spark):
    places = spark.range(3000).select(F.when(F.col("id") < 2000, 7).otherwise(F.col("id")).alias("kmer"), F.lit("c").alias("contig"),
                                      F.lit(0).alias("corder"), F.col("id").cast("int").alias("rpos"))
    asked = spark.createDataFrame([(1, 7), (2, 7), (2, 2500), (3, 99999)], "read_id long, kmer long")
    parts = {r.kmer: r.parts for r in seeds.frequent_kmers(places).collect()}
    assert parts == {7: 32}
    got = sorted((r.read_id, r.rpos) for r in seeds.seed_hits(asked, places).collect())
    assert got == sorted([(read, at) for read in (1, 2) for at in range(2000)] + [(2, 2500)])


def occurrences(genome: str, piece: str) -> int:
    turned = piece[::-1].translate(str.maketrans("ACGT", "TGCA"))
    return sum(genome.startswith(p, i) for p in (piece, turned) for i in range(len(genome)))


def test_rare_seeds_equal_a_plain_scan(spark):
    rng = random.Random(5)
    letters = lambda n: "".join(rng.choices("ACGT", k=n))
    unit = letters(40)
    genome = letters(200) + "".join(unit + letters(rng.randint(3, 9)) for _ in range(12)) + letters(200)
    reads = [genome[a:a + 90] for a in range(0, 600, 37)] + [unit + "N" + genome[30:80], letters(60), "", "NN"]
    k, max_occ = 8, 5
    wanted = set()
    for i, read in enumerate(reads):
        at = 0
        while at < len(read):
            end = next((e for e in range(at + 1, len(read) + 1)
                        if read[e - 1] == "N" or e - at > k and occurrences(genome, read[at:e]) < max_occ), None)
            if end is None:
                break
            if "N" not in read[at:end] and (n := occurrences(genome, read[at:end])):
                wanted.add((i, at, end, n))
            at = end
    code = lambda s: int(s.translate(str.maketrans("ACGT", "0123")), 4)
    gk = spark.createDataFrame([(code(genome[i:i + k]), "c", 0, i) for i in range(len(genome) - k + 1)], "kmer long, contig string, corder int, rpos int")
    table = spark.createDataFrame([("f", i, s) for i, s in enumerate(reads)], "path string, read_id long, seq string")
    matches = seeds.exact_matches(seeds.read_kmers(table, k), gk, k)
    got = {(r.read_id, r.qb, r.qe, r.occ) for r in seeds.rare_seeds(table, matches, k + 1, max_occ).collect()}
    assert len(wanted) > 20 and got == wanted


def test_regions_that_repeat_a_better_one_go(spark):
    rng = random.Random(3)
    rows = []
    for i in range(300):
        rb, n = rng.randint(0, 3000), rng.choice([90, 95, 100, 700])
        qb = rng.randint(0, 4)
        rows.append(("f", i % 3, i, "c", i % 2 == 0, qb, qb + n, rb, rb + n, rng.randint(50, 60)))
    def beaten(x, y):
        over = lambda a, b: min(x[b], y[b]) - max(x[a], y[a]) > 0.95 * min(x[b] - x[a], y[b] - y[a])
        return x[:2] == y[:2] and x[3:5] == y[3:5] and x[2] != y[2] and over(5, 6) and over(7, 8) and (-y[9], y[2]) < (-x[9], x[2])
    wanted = {x[2] for x in rows if not any(beaten(x, y) for y in rows)}
    table = spark.createDataFrame(rows, "path string, read_id long, chain_id long, contig string, is_rev boolean, qb int, qe int, rb int, re int, score int")
    assert {r.chain_id for r in mem.dedup_regions(table).collect()} == wanted and len(wanted) < 300


def test_kmers_equal_a_plain_scan(spark):
    random.seed(5)
    seqs = ["".join(random.choice("ACGTACGTN") for _ in range(n)) for n in (40, 3, 19, 0, 25)] + ["ACGT" * 2000]
    rows = spark.createDataFrame(list(enumerate(seqs)), "id int, seq string")
    for k in (4, 12):
        want = [(i, a, int(s[a:a + k].translate(str.maketrans("ACGT", "0123")), 4)) for i, s in enumerate(seqs)
                for a in range(len(s) - k + 1) if "N" not in s[a:a + k]]
        assert sorted(tuple(r) for r in explode_kmers(rows, k, ["id"]).collect()) == want


def test_matches_from_the_text_equal_those_of_all_kmers(spark):
    rng = random.Random(9)
    letters = lambda n: "".join(rng.choices("ACGT", k=n))
    turn = lambda s: s[::-1].translate(str.maketrans("ACGT", "TGCA"))
    unit = letters(31)
    main = letters(4080) + unit * 9 + "NNR" + letters(9000) + unit + letters(60)
    texts = {"main": main, "short": main[4000:4300] + letters(20)}
    tiles = spark.createDataFrame([("ref", c, i, t, t * genomes.TILE, s[t * genomes.TILE:(t + 1) * genomes.TILE + genomes.OVERLAP])
                                   for i, (c, s) in enumerate(texts.items()) for t in range(-(-len(s) // genomes.TILE))],
                                  "path string, contig string, corder int, tile long, tstart int, seq string")
    cut = [(a, a + n) for a, n in ((0, 90), (4050, 120), (4090, 19), (4090, 18), (8180, 60), (len(main) - 70, 70), (3900, 9000))]
    reads = [main[a:b] for a, b in cut] + [turn(main[a:b]) for a, b in cut]
    reads += [r[:40] + "N" + r[41:] for r in reads[:2]] + [letters(30) + main[:50], main[-50:].lower() + letters(30), "", None, "AT" * 20]
    table = spark.createDataFrame([("f", i, s) for i, s in enumerate(reads)], "path string, read_id long, seq string")
    rows = lambda m: sorted(tuple(r) for r in m.collect())
    for k in (15, 17, 19):
        wanted = rows(seeds.exact_matches(seeds.read_kmers(table, k), genomes.kmer_positions(tiles, k), k))
        assert rows(seeds.text_matches(table, tiles, k)) == wanted and len(wanted) > 50
