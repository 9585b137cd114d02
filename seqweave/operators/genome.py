"""Genome tables: contig catalog, fixed-width tiles, ambiguous runs, k-mer index and
windows under alignment spans.

The genome is never held as one string.  ``tiles`` cut every contig into fixed-width
windows (plus an overlap so that any k-mer or short span lies inside one tile); all
lookups are equi-joins on ``(contig, tile)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dna import explode_kmers
from ..functions.ordered import prefix_sum

GENOME_PATH = "ref/genome.fa"
ALLELE_PATH = "ref/hla_alleles.fa"
TILE = 4096
OVERLAP = 512


def contig_catalog(records: DataFrame, alt_names: DataFrame | None, ignore_alt: bool = False) -> DataFrame:
    """rid, name, comment, length, offset, n_ambs, is_alt for the records of one FASTA
    file (``sources.fasta.record_lengths``).  ``alt_names`` holds one ``name`` per ALT
    contig (qnames of the ALT map)."""
    cat = records.select(F.col("ordinal").alias("rid"), "name", "comment", "length", "offset", "n_ambs")
    if alt_names is None or ignore_alt:
        return cat.withColumn("is_alt", F.lit(False))
    alts = alt_names.select("name").distinct().withColumn("is_alt", F.lit(True))
    return cat.join(alts, "name", "left").withColumn("is_alt", F.coalesce("is_alt", F.lit(False))) \
        .select("rid", "name", "comment", "length", "offset", "n_ambs", "is_alt")


def contig_pieces(pieces: DataFrame, heads: DataFrame) -> DataFrame:
    """Sequence pieces keyed by contig name and file order: path, contig, corder, start, piece."""
    return pieces.join(heads.select("path", "hdr", F.col("name").alias("contig"), F.col("ordinal").alias("corder")),
                       ["path", "hdr"]).select("path", "contig", "corder", "start", "piece")


def tiles(cpieces: DataFrame, width: int = TILE, overlap: int = OVERLAP) -> DataFrame:
    """Fixed-width tiles: path, contig, corder, tile, tstart, seq where seq covers
    [tile*width, (tile+1)*width + overlap) clipped to the contig.  Each line piece goes to
    every tile whose extended range it meets; the pieces of a tile are concatenated in
    order (a tile holds at most width+overlap bases, so groups stay bounded)."""
    p = cpieces.withColumn("end", F.col("start") + F.length("piece"))
    first = F.greatest(F.floor((F.col("start") - overlap) / width), F.lit(0))
    last = F.floor((F.col("end") - 1) / width)
    p = p.withColumn("tile", F.explode(F.sequence(first.cast("long"), last.cast("long"))))
    lo = F.greatest(F.col("start"), F.col("tile") * width)
    hi = F.least(F.col("end"), (F.col("tile") + 1) * width + overlap)
    p = p.where(hi > lo).withColumn("part", F.substring("piece", (lo - F.col("start") + 1).cast("int"), (hi - lo).cast("int"))) \
        .withColumn("pstart", lo)
    return p.groupBy("path", "contig", "corder", "tile").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("pstart", "part"))), lambda s: s["part"]), "").alias("seq"),
        F.min("pstart").alias("tstart"))


def contig_lengths(tiles_df: DataFrame) -> DataFrame:
    """contig, clen of every contig with bases."""
    return tiles_df.groupBy("contig").agg(F.max(F.col("tstart") + F.length("seq")).cast("int").alias("clen"))


def ambiguous_runs(cpieces: DataFrame) -> DataFrame:
    """Maximal runs of one and the same non-ACGT letter: contig, start, length, base.

    Runs are first found inside each line (split at every change of letter), then runs
    that continue across line ends are merged: a run is continued by the run of the same
    letter starting where it ends (an equi-join), and run ids are a running count of
    run starts computed in two levels."""
    p = cpieces.where(F.col("piece").rlike("[^ACGT]"))
    runs = F.split("piece", r"(?<=(.))(?!\1)")
    p = p.select("contig", "start", F.posexplode(runs).alias("i", "run"), runs.alias("runs"))
    p = p.select("contig", (F.col("start") + F.aggregate(F.slice("runs", 1, F.col("i")), F.lit(0),
                                                          lambda a, x: a + F.length(x))).alias("rstart"),
                 F.length("run").alias("len"), F.substring("run", 1, 1).alias("base"))
    p = p.where((F.col("len") > 0) & ~F.col("base").isin("A", "C", "G", "T"))
    p = p.withColumn("rend", F.col("rstart") + F.col("len"))
    prev = p.select("contig", F.col("rend").alias("rstart"), "base").withColumn("cont", F.lit(1))
    flagged = p.join(prev, ["contig", "rstart", "base"], "left").withColumn("new", F.when(F.col("cont").isNull(), 1).otherwise(0))
    flagged = prefix_sum(flagged, ["contig"], "rstart", F.col("new"), "island", inclusive=True)
    return flagged.groupBy("contig", "island").agg(
        F.min("rstart").cast("int").alias("start"), F.sum("len").cast("int").alias("length"), F.first("base").alias("base")
    ).drop("island")


def kmer_positions(tiles_df: DataFrame, k: int = 19, width: int = TILE, strandless: bool = False) -> DataFrame:
    """Every forward-strand k-mer made only of A, C, G, T: kmer, contig, corder, rpos, and turned
    if ``strandless`` (:func:`explode_kmers`).  Each position is emitted by the one tile that owns its start."""
    from ..session import spread
    owned = spread(tiles_df, "contig", "tile").withColumn("seq", F.substring("seq", 1, width + k - 1))
    return explode_kmers(owned, k, ["contig", "corder", "tstart"], strandless=strandless).select(
        "kmer", "contig", "corder", (F.col("tstart") + F.col("at")).cast("int").alias("rpos"), *["turned"] * strandless)


def with_occurrence(kpos: DataFrame) -> DataFrame:
    """Adds occ, the number of positions of each k-mer (one shuffle keyed by kmer)."""
    return kpos.withColumn("occ", F.count(F.lit(1)).over(Window.partitionBy("kmer")))


def windows(spans: DataFrame, tiles_df: DataFrame, key: list[str], width: int = TILE) -> DataFrame:
    """Genome bases under spans: ``spans`` has key columns plus contig, ref_start,
    ref_end (already clamped); returns key + ref_seq.  Joins each span to the tiles it
    touches and stitches the slices back in order."""
    s = spans.withColumn("tile", F.explode(F.sequence(
        F.floor(F.col("ref_start") / width).cast("long"),
        F.floor((F.greatest(F.col("ref_end"), F.col("ref_start") + 1) - 1) / width).cast("long"))))
    t = tiles_df.select("contig", "tile", "tstart", F.col("seq").alias("tseq"))
    j = s.join(t, ["contig", "tile"])
    lo = F.greatest(F.col("ref_start"), F.col("tstart"))
    hi = F.least(F.col("ref_end"), F.col("tstart") + width)
    j = j.withColumn("part", F.when(hi > lo, F.substring("tseq", (lo - F.col("tstart") + 1).cast("int"), (hi - lo).cast("int"))).otherwise(F.lit("")))
    return j.groupBy(*key).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("tile", "part"))), lambda x: x["part"]), "").alias("ref_seq"))
