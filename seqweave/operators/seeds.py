"""Seeding: the read-to-genome join.

With a forward-strand k-mer table, every exact match of length >= k between a read
strand and the genome is a run of consecutive k-mer hits on one diagonal
(``rpos - qpos``).  Matches are therefore an equi-join on the k-mer code followed by a
gaps-and-islands aggregate per (read, strand, contig, diagonal); super-maximal matches
are the spans no other span of the same read contains, found with a running max over
the read's spans.  Every window here is partitioned by read, so it is bounded by the
read's own matches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dna import equal_runs, explode_kmers, fold_bases, reverse_complement
from ..session import fresh_folder
from . import genome as G

READ_KEY = ["path", "read_id"]
MAX_REPORT_OCC = 20
MAX_OCC = 500


def read_kmers(reads: DataFrame, k: int, key: list[str] = READ_KEY) -> DataFrame:
    """key, is_rev, qpos, kmer, rlen for every ACGT-only k-mer of each read strand."""
    folded = reads.select(*key, F.regexp_replace(F.upper("seq"), "[^ACGT]", "N").alias("seq"))
    both = folded.select(*key, F.lit(False).alias("is_rev"), "seq").unionByName(
        folded.select(*key, F.lit(True).alias("is_rev"), reverse_complement("seq").alias("seq")))
    both = both.withColumn("rlen", F.length("seq"))
    return explode_kmers(both, k, [*key, "is_rev", "rlen"]).select(*key, "is_rev", "rlen", F.col("at").alias("qpos"), "kmer")


PLACES_PER_PART = 64


def frequent_kmers(gk: DataFrame, per_part: int = PLACES_PER_PART) -> DataFrame:
    """kmer, parts of the k-mers with over ``per_part`` genome places, written so that the planner
    knows the table's size: it is broadcast when small and shuffled otherwise."""
    found = gk.groupBy("kmer").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > per_part).select(
        "kmer", F.ceil(F.col("n") / per_part).cast("int").alias("parts"))
    path = fresh_folder(gk.sparkSession, "frequent-kmers")
    found.write.parquet(path)
    return gk.sparkSession.read.schema(found.schema).parquet(path)


def seed_hits(rk: DataFrame, gk: DataFrame, per_part: int = PLACES_PER_PART, counted: int = 1) -> DataFrame:
    """Every read k-mer with every genome place of it.

    The places of a frequent k-mer are dealt to parts of about ``per_part`` and its read k-mers are
    copied to each part, so a repeat with millions of places is spread over many tasks.  How often a
    k-mer occurs only decides on its parts, so it may be estimated from one in ``counted`` places."""
    frequent = frequent_kmers(gk.where(F.pmod(F.xxhash64("contig", "rpos"), F.lit(counted)) == 0), per_part // counted)
    parts = F.coalesce("parts", F.lit(1))
    places = gk.join(frequent, "kmer", "left").withColumn("part", F.pmod(F.hash("contig", "rpos"), parts)).drop("parts")
    asked = rk.join(frequent, "kmer", "left").withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1))).drop("parts")
    return asked.join(places.hint("merge"), ["kmer", "part"]).drop("part")


def exact_matches(rk: DataFrame, gk: DataFrame, k: int, key: list[str] = READ_KEY) -> DataFrame:
    """Maximal exact matches: key, is_rev, qb, qe (read as sequenced), contig, corder,
    rb, length.  ``gk`` holds kmer, contig, corder, rpos; it is read twice."""
    hits = seed_hits(rk, gk.select("kmer", "contig", "corder", "rpos"))
    hits = hits.withColumn("diag", F.col("rpos") - F.col("qpos"))
    grp = Window.partitionBy(*key, "is_rev", "contig", "diag").orderBy("qpos")
    hits = hits.withColumn("isl", F.col("qpos") - F.row_number().over(grp))
    m = hits.groupBy(*key, "is_rev", "contig", "corder", "diag", "isl").agg(
        F.min("qpos").alias("q0"), F.max("qpos").alias("q1"), F.first("rlen").alias("rlen"))
    length = F.col("q1") - F.col("q0") + k
    qb = F.when(F.col("is_rev"), F.col("rlen") - (F.col("q1") + k)).otherwise(F.col("q0"))
    return m.select(*key, "is_rev", qb.cast("int").alias("qb"), (qb + length).cast("int").alias("qe"), "contig", "corder",
                    (F.col("diag") + F.col("q0")).cast("int").alias("rb"), length.cast("int").alias("length"),
                    F.col("rlen").cast("int").alias("rlen"))


def seed_length(k: int) -> int:
    """Length of the seeds that lead to matches of ``k`` bases: odd, so that none is its own reverse
    complement, and two bases shorter than ``k`` where they stay rare in a large genome."""
    return k - 2 if k % 2 and k >= 17 else k - 1 + k % 2


def text_matches(reads: DataFrame, tiles: DataFrame, k: int, key: list[str] = READ_KEY) -> DataFrame:
    """The matches of :func:`exact_matches`, found from the reads and the text of the genome.

    Every match of ``k`` bases holds a seed that starts at a multiple of ``k - seed + 1`` on the read, so
    only those seeds are looked up, for both strands at once.  Each diagonal they hit is then compared
    base by base with the genome, tile by tile, and runs that go on in the next tile are joined."""
    seed = seed_length(k)
    # Reads that share a number only get each other's diagonals to compare as well.
    text = reads.select(*key, fold_bases("seq").alias("seq")).withColumn("nr", F.pmod(F.xxhash64(*key), F.lit(1 << 40)))
    asked = explode_kmers(text.select("nr", "seq"), seed, ["nr"], k - seed + 1, True).withColumnRenamed("turned", "flipped")
    hits = seed_hits(asked, G.kmer_positions(tiles, seed, strandless=True).drop("corder"), counted=8)
    # Forward, a diagonal is the genome place of the read's first base; in reverse, it is that of its last
    # base, which the read's length gives below.
    is_rev = F.col("flipped") != F.col("turned")
    spots = hits.select("nr", "contig", is_rev.alias("is_rev"), F.when(is_rev, F.col("rpos") + F.col("at") + seed).otherwise(F.col("rpos") - F.col("at")).alias("spot"))
    lines = spots.repartition("nr").dropDuplicates().join(text.hint("merge"), "nr").withColumn("rlen", F.length("seq"))
    lines = lines.select(*key, "is_rev", "contig", "rlen", (F.col("spot") - F.when(F.col("is_rev"), F.col("rlen")).otherwise(0)).alias("diag"),
                         F.when(F.col("is_rev"), reverse_complement("seq")).otherwise(F.col("seq")).alias("seq"))
    first, last = F.greatest("diag", F.lit(0)), F.col("diag") + F.col("rlen")
    parts = lines.withColumn("tile", F.explode(F.sequence(F.floor(first / G.TILE), F.floor((last - 1) / G.TILE))))
    lo, hi = F.greatest(first, F.col("tile") * G.TILE), F.least(last, (F.col("tile") + 1) * G.TILE)
    same = [*key, "is_rev", "contig", "rlen", "diag"]
    parts = parts.select(*same, "tile", lo.cast("int").alias("lo"), (lo > first).alias("before"), (hi < last).alias("after"),
                         F.substring("seq", (lo - F.col("diag") + 1).cast("int"), (hi - lo).cast("int")).alias("q"))
    under = F.substring("tseq", (F.col("lo") - F.col("tstart") + 1).cast("int"), F.length("q"))
    beside = parts.join(tiles.select("contig", "corder", "tile", "tstart", F.col("seq").alias("tseq")), ["contig", "tile"])
    runs = _runs(beside.select(*same, "corder", "lo", "before", "after", "q", under.alias("r")), [*same, "corder"], k)
    # Ordered by diagonal and place, a run continues the one before it if it starts where that one ends.
    line = F.struct("is_rev", "contig", "diag")
    w = Window.partitionBy(*key).orderBy("is_rev", "contig", "diag", "rb")
    goes_on = (F.lag(line).over(w) == line) & (F.lag(F.col("rb") + F.col("length")).over(w) == F.col("rb"))
    runs = runs.withColumn("new", F.when(goes_on, 0).otherwise(1)).withColumn("run", F.sum("new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    m = runs.groupBy(*key, "run").agg(*[F.first(c).alias(c) for c in ("is_rev", "contig", "corder", "rlen", "diag")],
                                      F.min("rb").alias("rb"), F.sum("length").cast("int").alias("length")).where(F.col("length") >= k)
    at = F.col("rb") - F.col("diag")
    qb = F.when(F.col("is_rev"), F.col("rlen") - at - F.col("length")).otherwise(at).cast("int")
    return m.select(*key, "is_rev", qb.alias("qb"), (qb + F.col("length")).alias("qe"), "contig", "corder", "rb", "length", "rlen")


def _runs(beside: DataFrame, keep: list[str], k: int) -> DataFrame:
    """rb and length of the equal runs of ``q`` and ``r`` that have ``k`` bases or may go on in a neighbouring tile."""
    schema = beside.select(*keep, F.lit(0).alias("rb"), F.lit(0).alias("length")).schema

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner, start, length = equal_runs(batch["q"].to_pylist(), batch["r"].to_pylist())
            lo, before, after, size = (np.asarray(x.to_numpy(zero_copy_only=False))[owner] for x in (
                batch["lo"], batch["before"], batch["after"], pc.utf8_length(batch["q"])))
            kept = (length >= k) | (before & (start == 0)) | (after & (start + length == size))
            rows = pa.array(owner[kept])
            yield pa.RecordBatch.from_arrays([*(batch[c].take(rows) for c in keep), pa.array((lo + start)[kept].astype(np.int32)), pa.array(length[kept].astype(np.int32))],
                                             names=schema.names)

    return beside.mapInArrow(compare, schema)


def super_maximal(matches: DataFrame, key: list[str] = READ_KEY, max_report: int = MAX_REPORT_OCC) -> DataFrame:
    """Spans (key, qb, qe) contained in no other span of the read, with occ (places on
    both strands) and sorted ``contig:+pos`` / ``contig:-pos`` strings (1-based) when
    occ <= max_report."""
    place = F.concat(F.col("contig"), F.lit(":"), F.when(F.col("is_rev"), "-").otherwise("+"), (F.col("rb") + 1).cast("string"))
    spans = matches.groupBy(*key, "qb", "qe").agg(F.count(F.lit(1)).alias("occ"), F.collect_list(place).alias("pl"))
    before = Window.partitionBy(*key).orderBy(F.col("qb"), F.col("qe").desc()).rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("cover", F.max("qe").over(before))
    smem = spans.where(F.col("cover").isNull() | (F.col("cover") < F.col("qe")))
    return smem.select(*key, "qb", "qe", F.col("occ").cast("long"),
                       F.when(F.col("occ") <= max_report, F.array_sort("pl")).otherwise(F.array().cast("array<string>")).alias("positions"))


def smem_places(matches: DataFrame, smems: DataFrame, key: list[str] = READ_KEY) -> DataFrame:
    """The genome places of each super-maximal span (its maximal matches)."""
    return matches.join(smems.select(*key, "qb", "qe", "occ"), [*key, "qb", "qe"])


def interval_union_length(spans: Column) -> Column:
    """Length of the union of an array of struct(qb, qe) intervals."""
    srt = F.array_sort(spans)
    init = F.struct(F.lit(0).alias("tot"), F.lit(-1).alias("end"))
    out = F.aggregate(srt, init, lambda a, s: F.struct(
        (a["tot"] + F.greatest(s["qe"] - F.greatest(s["qb"], a["end"]), F.lit(0))).alias("tot"),
        F.greatest(a["end"], s["qe"]).alias("end")))
    return out["tot"]


def with_repeat_share(places: DataFrame, max_occ: int = MAX_OCC, key: list[str] = READ_KEY) -> DataFrame:
    """All places, with frac_rep: the share of the read covered by spans of over ``max_occ`` places."""
    repeated = F.collect_set(F.when(F.col("occ") > max_occ, F.struct("qb", "qe"))).over(Window.partitionBy(*key))
    return places.withColumn("frac_rep", F.coalesce(interval_union_length(repeated) / F.col("rlen"), F.lit(0.0)).cast("double"))


def cap_repeats(places: DataFrame, max_occ: int = MAX_OCC, key: list[str] = READ_KEY) -> DataFrame:
    """Keep at most ``max_occ`` evenly spaced places per span (sorted by contig order,
    rb, strand; every ``floor(occ / max_occ)``-th) and add frac_rep, the share of the
    read covered by over-limit spans."""
    w = Window.partitionBy(*key, "qb", "qe").orderBy("corder", "rb", "is_rev")
    step = F.greatest(F.floor(F.col("occ") / max_occ), F.lit(1))
    p = with_repeat_share(places, max_occ, key).withColumn("i", F.row_number().over(w) - 1)
    return p.where((F.col("occ") <= max_occ) | (((F.col("i") % step) == 0) & (F.col("i") / step < max_occ))).drop("i")


def longest_cover_histogram(reads: DataFrame, smems: DataFrame, key: list[str] = READ_KEY, cap: int = 255,
                            min_occ: int = 1) -> DataFrame:
    """length, n_bases: per read base, the longest span covering it (capped), 0 where no
    span covers it."""
    s = smems.where(F.col("occ") >= min_occ)
    per_base = s.select(*key, F.explode(F.sequence("qb", F.col("qe") - 1)).alias("p"),
                        (F.col("qe") - F.col("qb")).alias("len"))
    best = per_base.groupBy(*key, "p").agg(F.least(F.max("len"), F.lit(cap)).alias("length"))
    per_read = best.groupBy(*key).agg(F.count(F.lit(1)).alias("c"))
    zero = reads.select(*key, F.length("seq").alias("n")).join(per_read, key, "left").select(
        F.lit(0).cast("long").alias("length"), (F.col("n") - F.coalesce("c", F.lit(0))).alias("n_bases"))
    hist = best.select(F.col("length").cast("long"), F.lit(1).alias("n_bases")).unionByName(zero)
    return hist.groupBy("length").agg(F.sum("n_bases").cast("long").alias("n_bases")).where(F.col("n_bases") > 0) \
        .select(F.col("length").cast("int"), "n_bases")


RESEED_MIN_LEN = 28
RESEED_MAX_OCC = 10


def reseed(matches: DataFrame, smems: DataFrame, key: list[str] = READ_KEY, min_len: int = RESEED_MIN_LEN,
           max_occ: int = RESEED_MAX_OCC) -> DataFrame:
    """Second reseeding pass: for each super-maximal span of length >= ``min_len`` with
    occ <= ``max_occ``, the shorter maximal-match spans of the same read that cover its
    midpoint and occur more often than it.  A join within each read between the long rare
    spans and the read's spans with their counts."""
    spans = matches.groupBy(*key, "qb", "qe").agg(F.count(F.lit(1)).alias("occ"))
    long_rare = smems.where(((F.col("qe") - F.col("qb")) >= min_len) & (F.col("occ") <= max_occ)).select(
        *key, F.col("qb").alias("s_qb"), F.col("qe").alias("s_qe"), F.col("occ").alias("s_occ"),
        F.floor((F.col("qb") + F.col("qe")) / 2).alias("mid"))
    j = spans.join(long_rare, key).where(
        (F.col("qb") <= F.col("mid")) & (F.col("mid") < F.col("qe")) &
        ((F.col("qe") - F.col("qb")) < (F.col("s_qe") - F.col("s_qb"))) & (F.col("occ") > F.col("s_occ")))
    # Keep the longest of them: spans contained in another qualifying span of the same parent go.
    before = Window.partitionBy(*key, "s_qb", "s_qe").orderBy(F.col("qb"), F.col("qe").desc()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    j = j.withColumn("cover", F.max("qe").over(before)).where(F.col("cover").isNull() | (F.col("cover") < F.col("qe")))
    return j.select(*key, "qb", "qe", F.col("occ").cast("long"), F.col("s_qb").alias("parent_qb"),
                    F.col("s_qe").alias("parent_qe"), F.col("s_occ").cast("long").alias("parent_occ"))


RARE_OCC = 20


def shortest_rare_spans(stretches: list[tuple[int, int]], spans: list[tuple[int, int, int]], min_len: int,
                        max_occ: int) -> list[tuple[int, int, int]]:
    """Scan each stretch of a read from left to right for the shortest spans of at least ``min_len``
    bases with fewer than ``max_occ`` places; the next search starts where the last one ended.

    ``spans`` are the read's maximal matches as (start, end, places).  A piece of the read occurs
    once inside every match that contains it, so its places are counted from these alone."""
    spans = sorted(spans, key=lambda s: -s[1])
    found = []
    for at, stop in stretches:
        while at + min_len <= stop:
            around, end = 0, at + min_len
            for a, b, n in spans:
                if a <= at:
                    around += n
                    if around >= max_occ:
                        end = max(end, b + 1)
                        break
            if end > stop:
                break
            occ = sum(n for a, b, n in spans if a <= at and b >= end)
            if occ:
                found.append((at, end, occ))
            at = end
    return found


def rare_seeds(reads: DataFrame, matches: DataFrame, min_len: int, max_occ: int = RARE_OCC, key: list[str] = READ_KEY) -> DataFrame:
    """Third reseeding pass: :func:`shortest_rare_spans` of every read, between its unknown bases.

    ``min_len`` must not be below the k-mer length of ``matches``.  Returns key, qb, qe, occ."""
    spans = matches.groupBy(*key, "qb", "qe").agg(F.count(F.lit(1)).cast("int").alias("occ"))
    spans = spans.groupBy(*key).agg(F.collect_list(F.struct("qb", "qe", "occ")).alias("spans"))
    known = F.split(F.regexp_replace(F.upper("seq"), "[^ACGT]", "N"), "N")
    rows = reads.select(*key, F.transform(known, F.length).alias("lengths")).join(spans, key)
    schema = matches.select(*key, "qb", "qe", F.lit(0).cast("long").alias("occ")).schema

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for row in batch.to_dict("records"):
                stretches, at = [], 0
                for n in row["lengths"]:
                    stretches.append((at, at + int(n)))
                    at += int(n) + 1
                spans = [(s["qb"], s["qe"], s["occ"]) for s in row["spans"]]
                out += [(*[row[c] for c in key], *span) for span in shortest_rare_spans(stretches, spans, min_len, max_occ)]
            yield pd.DataFrame(out, columns=[*key, "qb", "qe", "occ"])

    return rows.mapInPandas(scan, schema)


def seed_places(matches: DataFrame, k: int, key: list[str] = READ_KEY) -> DataFrame:
    """Genome places that the aligner starts from: those of the super-maximal spans, of the shorter,
    more frequent spans in the middle of long rare ones, and of every other span above ``k``
    bases with fewer than ``RARE_OCC`` places.  The last two lead to near copies of a read's
    origin, without which its mapping quality would be too high."""
    smems = super_maximal(matches, key)
    rare = matches.groupBy(*key, "qb", "qe").agg(F.count("*").alias("occ")).where((F.col("qe") - F.col("qb") > k) & (F.col("occ") < RARE_OCC))
    spans = rare.union(smems.select(*key, "qb", "qe", "occ")).union(reseed(matches, smems, key).select(*key, "qb", "qe", "occ"))
    return smem_places(matches, spans.distinct(), key)
