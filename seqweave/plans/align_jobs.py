"""MEM alignment jobs: FASTQ reads to SAM records against the analysis genome (the
genome file plus the HLA allele contigs; contigs named in the ALT map are ALT)."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import pandas_udf
from pyspark.sql import functions as F

from ..operators import chains as CH
from ..operators import genome as G
from ..operators import mem as M
from ..operators import reads as R
from ..operators import seeds as S
from ..session import cut_lineage
from . import inputs as I

KEY = S.READ_KEY
SW_SEED = 15  # seed length of the local aligner
SAM_COLUMNS = ["path", "read_id", "qname", "flag", "rname", "pos", "mapq", "cigar", "rnext", "pnext", "tlen", "seq", "qual",
               "tags"]


class Genome:
    """The analysis genome's tables, built once per job: tiles, k-mer positions, contig
    lengths and ALT flags."""

    def __init__(self, spark: SparkSession, root: str, k: int = 19, path: str | None = None):
        pieces = I.contig_pieces(spark, root, path)
        file_rank = F.when(F.col("path") == G.GENOME_PATH, 0).otherwise(1)
        pieces = pieces.withColumn("corder", (file_rank * 1000000 + F.col("corder")).cast("int"))
        # The tables are materialised once in the shared checkpoint folder: the tiles feed
        # several joins, and short lineage keeps plans small and lets lost executors recover
        # from the checkpoint instead of re-parsing the FASTA text.  The k-mers take fifty
        # times the room of the tiles and are cut from them again wherever they are read.
        self.tiles = cut_lineage(G.tiles(pieces))
        self.kmers = G.kmer_positions(self.tiles, k)
        self.lengths = cut_lineage(G.contig_lengths(self.tiles))
        self.alt = cut_lineage(I.alt_names(spark, root).select(F.col("name").alias("contig"), F.lit(True).alias("is_alt")))
        self.k = k


def _filtered_chains(reads: DataFrame, genome: Genome, o: M.MemOptions = M.MemOptions()) -> DataFrame:
    m = cut_lineage(S.text_matches(reads, genome.tiles, genome.k))
    ch = CH.chain_weights(CH.chain_seeds(S.with_repeat_share(S.seed_places(m, genome.k))), o.min_chain_weight)
    ch = ch.join(genome.alt, "contig", "left").withColumn("is_alt", F.coalesce("is_alt", F.lit(False)))
    return cut_lineage(CH.filter_shadowed(ch, o.min_seed_len))


def aligned_regions(reads: DataFrame, genome: Genome, o: M.MemOptions = M.MemOptions()) -> DataFrame:
    """Seed, chain, filter, extend, deduplicate and mark the regions of each read."""
    reads = cut_lineage(reads)
    ch = _filtered_chains(reads, genome, o)
    reg = cut_lineage(M.extend_chains(ch, reads, genome.tiles, genome.lengths, o))
    reg = M.fuse_regions(M.dedup_regions(reg), reads, genome.tiles, genome.lengths, o)
    reg = reg.join(genome.alt, "contig", "left").withColumn("is_alt", F.coalesce("is_alt", F.lit(False)))
    return cut_lineage(M.mark_primary(reg, o))


def mem_records(reads: DataFrame, genome: Genome, o: M.MemOptions = M.MemOptions()) -> DataFrame:
    """SAM rows for single-end reads (reads: key, name, seq, qual, read_group)."""
    reads = cut_lineage(reads)
    marked = aligned_regions(reads, genome, o)
    rec = M.select_records(marked, o)
    xa = M.alternative_tags(marked, o)
    return M.format_sam(rec, reads, xa)


def fastq_reads(spark: SparkSession, root: str, layouts: list[str], files: DataFrame | None = None) -> DataFrame:
    r = R.normalize_reads(I.reads_with_delivery(spark, root, files)).where(F.col("layout").isin(*layouts))
    return r


def align_mem_single(spark: SparkSession, root: str) -> DataFrame:
    """Single-end FASTQ files aligned with the MEM algorithm: one primary row per read,
    supplementary rows for split hits, XA/SA tags, mapping qualities and read groups."""
    reads = fastq_reads(spark, root, ["single"])
    return mem_records(reads, Genome(spark, root)).select(*SAM_COLUMNS)


def _first_base(cigar: str = "cigar"):
    """0-based place of a record's first base, leading clips included."""
    return F.col("pos") - 1 - F.coalesce(F.regexp_extract(cigar, r"^(\d+)[SH]", 1).try_cast("int"), F.lit(0))


def mate_placement(origins: DataFrame, records: DataFrame, slack: int = 5) -> DataFrame:
    """How many second mates return to their origin, by ``kind``, and how many of those whose first
    mate is surely right.

    ``origins`` has ``read_id, mate, kind, contig, start, is_rev``; ``records`` are SAM rows with
    ``read_id``.  A mate is right as in :func:`placement_accuracy`; it anchors its partner with a
    mapping quality of 10 or more."""
    placed = records.where(F.col("flag").bitwiseAND(0x904) == 0).select(
        "read_id", F.when(F.col("flag").bitwiseAND(128) != 0, 2).otherwise(1).alias("mate"), "rname", "mapq",
        (F.col("flag").bitwiseAND(16) != 0).alias("rev"), _first_base().alias("at"))
    right = (F.col("rname") == F.col("contig")) & (F.col("rev") == F.col("is_rev")) & (F.abs(F.col("at") - F.col("start")) <= slack)
    j = origins.join(placed, ["read_id", "mate"], "left").withColumn("right", F.coalesce(right, F.lit(False)))
    anchors = j.where("mate = 1 and right and mapq >= 10").select("read_id", F.lit(True).alias("anchored"))
    j = j.where("mate = 2").join(anchors, "read_id", "left").withColumn("anchored", F.coalesce("anchored", F.lit(False)))
    return j.groupBy("kind").agg(F.count("*").alias("n_reads"), F.count("rname").alias("n_mapped"), F.count_if(F.col("right")).alias("n_right"),
                                 F.count_if(F.col("anchored")).alias("n_anchored"), F.count_if(F.col("anchored") & F.col("right")).alias("n_anchored_right"))


def long_read_placement(truth: DataFrame, records: DataFrame, size: int = 4000, slack: int = 100) -> DataFrame:
    """How many long reads are mapped and come back whole, by ``kind``.

    ``truth`` has ``read_id, kind, contig, start, is_rev`` of reads cut from ``size`` bases; those of the
    kind ``inverted`` have their second half turned round and need a record for each half, on opposite
    strands.  ``records`` are SAM rows with their span ``rb`` to ``re``."""
    half = size // 2
    parts = truth.withColumn("part", F.explode(F.when(F.col("kind") == "inverted", F.array(*[
        F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.lit(turned).alias("turned")) for a, b, turned in ((0, half, False), (half, size, True))]))
        .otherwise(F.array(F.struct(F.lit(0).alias("a"), F.lit(size).alias("b"), F.lit(False).alias("turned"))))))
    hits = records.where(F.col("flag").bitwiseAND(0x104) == 0).select("read_id", "rname", "rb", "re", (F.col("flag").bitwiseAND(16) != 0).alias("rev"))
    right = ((F.col("rname") == F.col("contig")) & (F.col("rev") == (F.col("is_rev") != F.col("part.turned"))) &
             (F.abs(F.col("rb") - F.col("start") - F.col("part.a")) <= slack) & (F.abs(F.col("re") - F.col("start") - F.col("part.b")) <= slack))
    found = parts.join(hits, "read_id", "left").groupBy("read_id", "kind", "part").agg(F.max(F.coalesce(right, F.lit(False))).alias("right"), F.count("rname").alias("n"))
    reads = found.groupBy("read_id", "kind").agg(F.min("right").alias("right"), F.max("n").alias("n"))
    return reads.groupBy("kind").agg(F.count("*").alias("n_reads"), F.count_if(F.col("n") > 0).alias("n_mapped"), F.count_if("right").alias("n_complete"))


MAPQ_BANDS = ["unmapped", "0", "1-9", "10-19", "20-29", "30-39", "40-49", "50-59", "60"]


def placement_accuracy(truth: DataFrame, records: DataFrame, slack: int = 5) -> DataFrame:
    """Share of reads placed at their origin, one row per band of mapping quality.

    ``truth`` has ``read_id, contig, start, is_rev``; ``records`` are SAM rows with ``read_id``.  A
    read is right when its primary record has the origin's contig and strand and its first
    base, clipped ones included, lies within ``slack`` bases of ``start``."""
    placed = records.where(F.col("flag").bitwiseAND(0x904) == 0).select(
        "read_id", "rname", "mapq", (F.col("flag").bitwiseAND(16) != 0).alias("rev"), _first_base().alias("at"))
    j = truth.select("read_id", "contig", "start", "is_rev").join(placed, "read_id", "left")
    right = (F.col("rname") == F.col("contig")) & (F.col("rev") == F.col("is_rev")) & (F.abs(F.col("at") - F.col("start")) <= slack)
    tens = F.floor(F.col("mapq") / 10).cast("int")
    band = (F.when(F.col("mapq").isNull(), 0).when(F.col("mapq") == 0, 1).otherwise(tens + 2))
    counts = j.groupBy(band.alias("nr")).agg(F.count("*").alias("n_reads"), F.count_if(F.coalesce(right, F.lit(False))).alias("n_right"))
    names = truth.sparkSession.createDataFrame(list(enumerate(MAPQ_BANDS)), "nr int, band string")
    n = F.coalesce("n_reads", F.lit(0))
    return names.join(counts, "nr", "left").select(
        "band", n.alias("n_reads"), F.coalesce("n_right", F.lit(0)).alias("n_right"), (F.col("n_right") / F.expr("nullif(n_reads, 0)")).alias("share"))


def mem_placement_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Align the simulated reads of ``read_truth`` with the MEM algorithm and report how many
    return to their origin, by mapping quality."""
    truth = I.read_table(spark, root, "read_truth")
    reads = truth.select(F.lit("read_truth").alias("path"), "read_id", F.col("read_id").cast("string").alias("name"), "seq",
                         F.repeat(F.lit("I"), F.length("seq")).alias("qual"), F.lit(None).cast("string").alias("read_group"))
    records = mem_records(reads, Genome(spark, root, path=G.GENOME_PATH))
    return placement_accuracy(truth, records)


def paired_records(reads: DataFrame, genome: Genome, o: M.MemOptions = M.MemOptions()) -> DataFrame:
    """SAM rows for reads carrying pair_path, pair_id and mate (1, 2, or 0 for a read
    without a mate)."""
    from ..operators import pairing as P
    reads = cut_lineage(reads)
    marked = aligned_regions(reads, genome, o)
    marked, m1, m2, model, pairs = P.pair_with_rescue(marked, reads, genome, lambda r: M.mark_primary(M.dedup_regions(r), o), o)
    marked = cut_lineage(P.take_pairs(marked, m1, m2, reads, pairs, o))
    rec = P.apply_pairing(marked, reads, P.close_pairs(m1, m2, model), o)
    sam = M.format_sam(rec, reads, M.alternative_tags(marked, o), carry=("proper",))
    return P.pair_flags(sam, reads)


def mate_file_reads(spark: SparkSession, root: str, files: DataFrame | None = None) -> DataFrame:
    """Reads of two-file pairs with their pair key: mate 1 files name the pair."""
    pairs = R.mate_file_pairs(I.manifest_latest(spark, root, files))
    reads = fastq_reads(spark, root, ["paired"], files)
    r1 = reads.join(pairs.select(F.col("r1_path").alias("path")), "path").withColumn("pair_path", F.col("path"))
    r2 = reads.join(pairs.select(F.col("r2_path").alias("path"), F.col("r1_path").alias("pair_path")), "path")
    both = r1.unionByName(r2).withColumn("pair_id", F.col("read_id"))
    return both.withColumn("mate", F.col("mate").cast("int"))


def interleaved_reads(spark: SparkSession, root: str, files: DataFrame | None = None) -> DataFrame:
    """Reads of interleaved files with pair keys from neighbouring equal names."""
    reads = fastq_reads(spark, root, ["interleaved"], files)
    split = R.split_interleaved(reads)
    return reads.drop("mate").join(split, KEY).withColumn("pair_path", F.col("path"))


def align_mem_paired(spark: SparkSession, root: str) -> DataFrame:
    """Paired reads from two mate files aligned with the MEM algorithm: insert-size
    model per library, best pair of hits, proper-pair flags, pair MAPQ and mate
    fields."""
    return paired_records(mate_file_reads(spark, root), Genome(spark, root)).select(*SAM_COLUMNS)


def align_mem_interleaved(spark: SparkSession, root: str) -> DataFrame:
    """Interleaved paired files aligned with the MEM algorithm (neighbours with equal
    names are mates; unmatched records are aligned as single reads)."""
    return paired_records(interleaved_reads(spark, root), Genome(spark, root)).select(*SAM_COLUMNS)


def long_reads(spark: SparkSession, root: str, files: DataFrame | None = None) -> DataFrame:
    """Reads of FASTA files with their numeric QUAL files."""
    from . import read_jobs
    lr = read_jobs.qual_to_fastq(spark, root, files=files)
    latest = I.manifest_latest(spark, root, files).select("path", "read_group")
    reads = lr.select("path", F.col("record").alias("read_id"), "name", F.upper("seq").alias("seq"), "qual").join(latest, "path")
    return reads.withColumn("seq", F.regexp_replace("seq", "[^ACGT]", "N"))


def align_long_reads(spark: SparkSession, root: str) -> DataFrame:
    """Long noisy reads (FASTA with numeric QUAL files) aligned with the MEM algorithm
    under the long-read preset (k 17, low gap and mismatch costs, no clipping penalty),
    giving split hits as supplementary rows."""
    o = M.LONG_READ
    return mem_records(long_reads(spark, root), Genome(spark, root, k=o.min_seed_len), o).select(*SAM_COLUMNS)


def remap_alignments(spark: SparkSession, root: str) -> DataFrame:
    """Reads recovered from earlier SAM alignments (mate 1, mate 2 and unpaired rows, reverse strand
    undone) realigned with the MEM algorithm, keeping their read groups.

    The new records are post-processed with the ALT map: mapping qualities are estimated again
    between groups of hits that overlap on the primary assembly (``om`` keeps the aligner's), and hits
    on ALT contigs in the reported hit's group get supplementary rows of their own, without bases."""
    from .sam_jobs import adjust_records
    sam = cut_lineage(remapped_records(spark, root).withColumn("line_no", F.monotonically_increasing_id()))
    fixed = adjust_records(sam, spark, root).select("path", "line_no", "alt_index", "flag", "rname", "pos", "mapq", "cigar", "om")
    rest = sam.select("path", "line_no", "read_id", "qname", "rnext", "pnext", "tlen", "seq", "qual", "tags")
    own = F.col("alt_index") == 0
    return fixed.join(rest, ["path", "line_no"]).select(
        *[F.when(own, F.col(c)).otherwise(other).alias(c) if (other := {"seq": "*", "qual": "*", "tags": None}.get(c, c)) != c else F.col(c)
          for c in SAM_COLUMNS], "om")


def remapped_records(spark: SparkSession, root: str) -> DataFrame:
    """SAM rows of the reads recovered from earlier alignments, before post-processing."""
    from ..operators import alignments as A
    rec = I.sam_records(spark, root)
    parts = [A.alignments_to_reads(rec, w) for w in (1, 2, 0)]
    recovered = parts[0].unionByName(parts[1]).unionByName(parts[2])
    recovered = recovered.withColumn("read_id", F.xxhash64("qname", "mate")) \
        .withColumn("seq", F.regexp_replace(F.upper("seq"), "[^ACGT]", "N"))
    reads = recovered.select("path", "read_id", F.col("qname").alias("name"), "seq", "qual", "read_group",
                             F.col("path").alias("pair_path"), F.xxhash64("qname").alias("pair_id"), "mate",
                             F.coalesce("read_group", F.lit("")).alias("library"))
    return paired_records(reads, Genome(spark, root))


CHANGES = ["same", "moved", "lost", "gained", "unmapped"]


def remap_changes(before: DataFrame, after: DataFrame, slack: int = 5) -> DataFrame:
    """How many reads of each file stayed, moved, were lost or were gained from one table of SAM records
    to the next, and how many of them are now placed with a mapping quality of 30 or more.

    A read is a mate of a file's read name.  It stays when contig and strand are equal and its first
    base, clipped ones included, moves by at most ``slack``.  Reads with several earlier primary records
    are left out.  Every file has a row for each change."""
    key = ["path", "qname", "mate"]
    unplaced = F.col("flag").bitwiseAND(4) != 0
    primary = lambda r, p: r.where(F.col("flag").bitwiseAND(0x900) == 0).withColumn("mate", F.col("flag").bitwiseAND(0xC0)).groupBy(*key).agg(
        F.count("*").alias(p + "n"), F.min(F.when(~unplaced, F.struct("rname", F.col("flag").bitwiseAND(16).alias("rev"), _first_base().alias("at"), "mapq"))).alias(p))
    j = primary(before, "old").where("oldn = 1").join(primary(after, "new"), key, "left")
    near = (F.col("old.rname") == F.col("new.rname")) & (F.col("old.rev") == F.col("new.rev")) & (F.abs(F.col("old.at") - F.col("new.at")) <= slack)
    change = (F.when(F.col("old").isNull() & F.col("new").isNull(), "unmapped").when(F.col("old").isNull(), "gained")
              .when(F.col("new").isNull(), "lost").when(near, "same").otherwise("moved"))
    counts = j.groupBy("path", change.alias("change")).agg(F.count("*").alias("n_reads"), F.count_if(F.coalesce(F.col("new.mapq") >= 30, F.lit(False))).alias("n_confident"))
    grid = before.select("path").distinct().select("path", F.explode(F.array(*map(F.lit, CHANGES))).alias("change"))
    return grid.join(counts, ["path", "change"], "left").na.fill(0, ["n_reads", "n_confident"])


def remap_concordance(spark: SparkSession, root: str) -> DataFrame:
    """What remapping (:func:`remap_alignments`) changes for the reads of every alignment file."""
    return remap_changes(I.sam_records(spark, root), remap_alignments(spark, root))


def _backtrack_inputs(spark: SparkSession, root: str):
    from ..operators import backtrack as B
    reads = R.normalize_reads(I.reads_with_delivery(spark, root), backtrack=True)
    reads = reads.where((F.col("layout") == "single") | (F.col("quality_offset") == 64))
    reads = cut_lineage(reads.withColumn("seq", F.regexp_replace(F.upper("seq"), "[^ACGT]", "N")))
    tiles = cut_lineage(I.genome_tiles(spark, root))
    kmers = G.kmer_positions(tiles, B.PIECE_K)  # cheaper to cut again than to keep
    return reads, tiles, kmers, cut_lineage(B.budget_table(reads))


def bounded_edit_hits(spark: SparkSession, root: str) -> DataFrame:
    """End-to-end placements of single-end and old-style short reads within the
    length-dependent budget of differences (at most one gap)."""
    from ..operators import backtrack as B
    reads, tiles, kmers, budget = _backtrack_inputs(spark, root)
    return B.bounded_hits(reads, tiles, kmers, budget)


def bounded_edit_report(spark: SparkSession, root: str) -> DataFrame:
    """The placements of :func:`bounded_edit_hits` with their exact differences from the genome."""
    from ..operators import backtrack as B
    reads, tiles, kmers, budget = _backtrack_inputs(spark, root)
    return B.describe_placements(cut_lineage(B.bounded_placements(reads, tiles, kmers, budget)), reads, tiles)


def pick_backtrack_hit(spark: SparkSession, root: str) -> DataFrame:
    """The chosen backtrack hit per read with best/other hit counts and MAPQ."""
    from ..operators import backtrack as B
    reads, tiles, kmers, budget = _backtrack_inputs(spark, root)
    hits = cut_lineage(B.bounded_hits(reads, tiles, kmers, budget))
    return B.pick_hit(hits, reads, budget)


def backtrack_insert_model(spark: SparkSession, root: str) -> DataFrame:
    """Insert statistics for backtrack pairing of old-style mate files."""
    from ..operators import backtrack as B
    reads, tiles, kmers, budget = _backtrack_inputs(spark, root)
    picked = cut_lineage(B.pick_hit(cut_lineage(B.bounded_hits(reads, tiles, kmers, budget)), reads, budget))
    pairs = R.mate_file_pairs(I.manifest_latest(spark, root))
    return B.insert_model(picked, reads, pairs, cut_lineage(G.contig_lengths(tiles)))


def align_backtrack_single(spark: SparkSession, root: str) -> DataFrame:
    """Single-end short reads aligned by bounded-edit search: one chosen hit per read
    with backtrack MAPQ, the gap refined by an end-to-end banded alignment, and
    XT/X0/X1/XM/XO/XG/NM/MD tags."""
    from ..operators import backtrack as B
    reads, tiles, kmers, budget = _backtrack_inputs(spark, root)
    reads = reads.where(F.col("layout") == "single")
    hits = cut_lineage(B.bounded_hits(reads, tiles, kmers, budget))
    picked = cut_lineage(B.pick_hit(hits, reads, budget))
    return B.to_sam(picked, reads, tiles, budget).select(
        "path", "read_id", "qname", "flag", "rname", "pos", "mapq", "cigar", "rnext", "pnext", "tlen", "seq", "qual", "tags")


def _sw_reads(spark: SparkSession, root: str) -> DataFrame:
    """Long reads (FASTA with QUAL) and single-end FASTQ reads."""
    from . import read_jobs
    lr = read_jobs.qual_to_fastq(spark, root)
    latest = I.manifest_latest(spark, root).select("path", "read_group")
    long_reads = lr.select("path", F.col("record").alias("read_id"), "name",
                           F.regexp_replace(F.upper("seq"), "[^ACGT]", "N").alias("seq"), "qual").join(latest, "path")
    short = fastq_reads(spark, root, ["single"]).select("path", "read_id", "name", "seq", "qual", "read_group")
    return long_reads.unionByName(short)


def _sw_hits(spark: SparkSession, root: str):
    from ..operators import sw as W
    o = W.SW
    reads = cut_lineage(_sw_reads(spark, root))
    genome = Genome(spark, root, k=o.min_seed_len)
    k = genome.k
    m = cut_lineage(S.text_matches(reads, genome.tiles, k))
    places = S.with_repeat_share(S.smem_places(m, S.super_maximal(m)))
    ch = cut_lineage(W.prune_weak_chains(CH.chain_weights(CH.chain_seeds(places, w=o.band))))
    reg = M.extend_chains(ch, reads, genome.tiles, genome.lengths, o)
    reg = reg.join(ch.select(*KEY, "chain_id", "n_seeds"), [*KEY, "chain_id"]).where(F.col("score") >= o.min_score)
    return reads, cut_lineage(reg), o


def prune_weak_chains(spark: SparkSession, root: str) -> DataFrame:
    """Chains of 15-base seeds left after pruning weak chains inside much stronger ones."""
    from ..operators import sw as W
    reads = cut_lineage(_sw_reads(spark, root).select(*KEY, "seq"))
    genome = Genome(spark, root, k=W.SW.min_seed_len)
    m = cut_lineage(S.text_matches(reads, genome.tiles, genome.k))
    places = S.with_repeat_share(S.smem_places(m, S.super_maximal(m)))
    ch = W.prune_weak_chains(CH.chain_weights(CH.chain_seeds(places, w=W.SW.band)))
    return ch.select("path", "read_id", "chain_id", "contig", "is_rev", "qb", "qe", "weight", "n_seeds")


def local_sw_hits(spark: SparkSession, root: str) -> DataFrame:
    """Local-alignment hits of long and single-end reads from chains of short seeds."""
    _, reg, _ = _sw_hits(spark, root)
    return reg.select("path", "read_id", "chain_id", "contig", "is_rev", "qb", "qe", "rb", "re", "score", "cigar", "n_seeds")


def resolve_sw_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """Local hits left after removing duplicates and read-overlapping weaker hits, with the
    best loser's score."""
    from ..operators import sw as W
    _, reg, _ = _sw_hits(spark, root)
    return W.resolve_overlaps(reg).select("path", "read_id", "chain_id", "contig", "is_rev", "qb", "qe", "rb", "re",
                                          "score", "xs", "rank")


def sw_sam_records(spark: SparkSession, root: str) -> DataFrame:
    """SAM rows of resolved local hits: the best hit primary, others supplementary, MAPQ
    from the local-alignment formula, tags NM MD AS XS RG and XE (supporting seeds)."""
    from ..operators import sw as W
    reads, reg, o = _sw_hits(spark, root)
    res = W.resolve_overlaps(reg)
    rec = res.withColumn("mapq", W.sw_mapq(o)).withColumn("nth", F.col("rank") + 1) \
        .withColumn("kind", F.when(F.col("rank") == 0, "primary").otherwise("supplementary")) \
        .withColumn("sub", F.col("xs"))
    sam = M.format_sam(rec, reads, None, soft_clip_supplementary=True, carry=("n_seeds",))
    xe = F.when(F.col("n_seeds").isNotNull(), F.array(F.concat(F.lit("XE:i:"), F.col("n_seeds").cast("string"))))
    sam = sam.withColumn("tag_list", F.concat(F.col("tag_list"), F.coalesce(xe, F.array().cast("array<string>"))))
    sam = sam.withColumn("tags", F.map_from_entries(F.transform("tag_list", lambda t: F.struct(
        F.substring_index(t, ":", 1).alias("k"), F.substring(t, 4, 1 << 30).alias("v")))))
    return sam.select(*SAM_COLUMNS)


def align_sw_single(spark: SparkSession, root: str) -> DataFrame:
    """Long and single-end reads aligned by local alignment from short seeds: resolved
    hits with XS and the local-alignment MAPQ, as SAM rows."""
    return sw_sam_records(spark, root)


# Stages of the MEM aligner as reports over all FASTQ reads (single-read view).

def _all_reads(spark: SparkSession, root: str) -> DataFrame:
    return cut_lineage(R.normalize_reads(I.reads_with_delivery(spark, root)))


REGION_COLUMNS = ["path", "read_id", "chain_id", "contig", "is_rev", "qb", "qe", "rb", "re", "score", "cigar", "nm", "md"]


def extend_chains(spark: SparkSession, root: str) -> DataFrame:
    """Aligned region (read span, genome span, score, CIGAR, NM, MD) of every kept chain."""
    reads = _all_reads(spark, root)
    genome = Genome(spark, root)
    return M.extend_chains(_filtered_chains(reads, genome), reads, genome.tiles, genome.lengths).select(*REGION_COLUMNS)


def dedup_regions(spark: SparkSession, root: str) -> DataFrame:
    """Regions left after removing near-identical regions of the same read and fusing those that
    one long gap keeps apart."""
    reads = _all_reads(spark, root)
    genome = Genome(spark, root)
    reg = cut_lineage(M.extend_chains(_filtered_chains(reads, genome), reads, genome.tiles, genome.lengths))
    return M.fuse_regions(M.dedup_regions(reg), reads, genome.tiles, genome.lengths).select(*REGION_COLUMNS)


def _marked(spark, root):
    reads = _all_reads(spark, root)
    genome = Genome(spark, root)
    return reads, aligned_regions(reads, genome)


def mark_primary_hits(spark: SparkSession, root: str) -> DataFrame:
    """Each read's regions ranked and marked primary (parent -1) or secondary to a better
    overlapping hit, with sub, sub_n and ALT status."""
    _, mk = _marked(spark, root)
    return mk.select(*REGION_COLUMNS, "is_alt", "rank", "parent", "sub", "sub_n")


def mem_mapping_quality(spark: SparkSession, root: str) -> DataFrame:
    """Mapping quality of every primary region from score, sub, sub_n and frac_rep."""
    _, mk = _marked(spark, root)
    return mk.where(F.col("parent") == -1).select("path", "read_id", "chain_id", "score", "sub", "sub_n",
                                                  F.round("frac_rep", 6).alias("frac_rep"), M.mapping_quality().alias("mapq"))


def select_records(spark: SparkSession, root: str) -> DataFrame:
    """Regions that become SAM records: primary or supplementary, with MAPQ."""
    _, mk = _marked(spark, root)
    return M.select_records(mk).select("path", "read_id", "chain_id", "contig", "is_rev", "rb", "score", "kind", "mapq")


def alternative_hit_tags(spark: SparkSession, root: str) -> DataFrame:
    """XA lists (alternative hits) and SA lists (other parts of split reads) per record."""
    reads, mk = _marked(spark, root)
    rec = M.select_records(mk)
    sam = M.format_sam(rec, reads, M.alternative_tags(mk))
    return sam.where(F.col("kind") != "unmapped").select(
        "path", "read_id", "rname", "pos", "flag", F.col("tags")["XA"].alias("xa"), F.col("tags")["SA"].alias("sa"))


def format_sam_records(spark: SparkSession, root: str) -> DataFrame:
    """SAM rows of every FASTQ read aligned one read at a time."""
    reads = _all_reads(spark, root)
    return mem_records(reads, Genome(spark, root)).select(*SAM_COLUMNS)


def _pairs(spark, root):
    from ..operators import pairing as P
    reads = cut_lineage(mate_file_reads(spark, root))
    genome = Genome(spark, root)
    return reads, *P.pair_with_rescue(aligned_regions(reads, genome), reads, genome, lambda r: M.mark_primary(M.dedup_regions(r)))


def pair_hits(spark: SparkSession, root: str) -> DataFrame:
    """Best pair of hits per read pair of the mate files, rescued mates included, with pair score
    and whether it beats the unpaired placement."""
    return _pairs(spark, root)[-1].select("pair_path", "pair_id", "a_chain_id", "b_chain_id", "o", "proper")


def pair_mapping_quality(spark: SparkSession, root: str) -> DataFrame:
    """Mapping quality of each mapped mate of the mate files after pairing, with the quality of
    its pair where one was chosen."""
    from ..operators import pairing as P
    reads, marked, m1, m2, model, pairs = _pairs(spark, root)
    records = P.apply_pairing(P.take_pairs(marked, m1, m2, reads, pairs), reads, P.close_pairs(m1, m2, model))
    return (records.where("nth = 1").join(reads.select(*KEY, *P.PAIR, "mate"), KEY).join(pairs.where("proper").select(*P.PAIR, "pair_q"), P.PAIR, "left")
            .select(*P.PAIR, "mate", "mapq", "proper", "pair_q"))


def backtrack_pair_hits(spark: SparkSession, root: str) -> DataFrame:
    """Best pair of backtrack hits per read pair of old-style mate files, by a cost with
    an insert-size tail term, with shared mapping qualities."""
    from ..operators import backtrack as B
    reads, tiles, kmers, budget = _backtrack_inputs(spark, root)
    hits = cut_lineage(B.bounded_hits(reads, tiles, kmers, budget))
    picked = cut_lineage(B.pick_hit(hits, reads, budget))
    pairs = R.mate_file_pairs(I.manifest_latest(spark, root))
    model = cut_lineage(B.insert_model(picked, reads, pairs, cut_lineage(G.contig_lengths(tiles))))
    return B.pair_hits(hits, picked, reads, pairs, model)


RESCORE_FLANK = 50


def rescore_long_read_seeds(spark: SparkSession, root: str) -> DataFrame:
    """Seeds of long reads shorter than L = 1.1 x the preset's minimum chain weight (44),
    with the local-alignment score of a window of 50 bases around each seed; a seed is kept
    when that score reaches a x L.  Only reads with L <= 5% of their length are rescored;
    other seeds are kept as they are."""
    from ..functions.banded import align_batch
    from ..functions.dna import reverse_complement
    from ..session import spread
    o = M.LONG_READ
    min_len = int(1.1 * 40)

    @pandas_udf("int")
    def local_score(q: pd.Series, r: pd.Series, dlo: pd.Series, dhi: pd.Series) -> pd.Series:
        res = align_batch(list(q), [x or "" for x in r], [int(x) for x in dlo], [int(x) for x in dhi],
                          o.match, o.mismatch, o.gap_open, o.gap_ext, 0, 0)
        return pd.Series([x["score"] if x else 0 for x in res])

    from . import read_jobs
    lr = read_jobs.qual_to_fastq(spark, root)
    reads = cut_lineage(lr.select("path", F.col("record").alias("read_id"),
                                  F.regexp_replace(F.upper("seq"), "[^ACGT]", "N").alias("seq")))
    genome = Genome(spark, root, k=o.min_seed_len)
    m = cut_lineage(S.text_matches(reads, genome.tiles, genome.k))
    places = cut_lineage(S.with_repeat_share(S.smem_places(m, S.super_maximal(m))))
    p = places.join(reads, KEY).withColumn("len", F.col("qe") - F.col("qb"))
    check = (F.col("len") < min_len) & (F.lit(min_len) <= 0.05 * F.col("rlen"))
    sseq = F.when(F.col("is_rev"), reverse_complement("seq")).otherwise(F.col("seq"))
    sq0 = F.when(F.col("is_rev"), F.col("rlen") - F.col("qe")).otherwise(F.col("qb"))
    p = p.withColumn("sq0", sq0).withColumn("w_q0", F.greatest(F.col("sq0") - RESCORE_FLANK, F.lit(0))) \
        .withColumn("w_q1", F.least(F.col("sq0") + F.col("len") + RESCORE_FLANK, F.col("rlen"))) \
        .withColumn("qwin", F.substring(sseq, F.col("w_q0") + 1, F.col("w_q1") - F.col("w_q0")))
    p = p.withColumn("ref_start", F.greatest(F.col("rb") - RESCORE_FLANK, F.lit(0))) \
        .withColumn("ref_end", F.col("rb") + F.col("len") + RESCORE_FLANK)
    cid = [*KEY, "qb", "qe", "contig", "rb", "is_rev"]
    to_check = p.where(check)
    w = G.windows(to_check.select(*cid, "ref_start", "ref_end"), genome.tiles, cid)
    c = spread(to_check.join(w, cid), *KEY, factor=2)
    diag = (F.col("rb") - F.col("ref_start")) - (F.col("sq0") - F.col("w_q0"))
    c = c.withColumn("sw_score", local_score("qwin", "ref_seq", diag - RESCORE_FLANK, diag + RESCORE_FLANK))
    checked = c.select(*cid, "sw_score", (F.col("sw_score") >= o.match * min_len).alias("kept"))
    rest = p.where(~check).select(*cid, F.lit(None).cast("int").alias("sw_score"), F.lit(True).alias("kept"))
    return checked.unionByName(rest)


def rescue_mates(spark: SparkSession, root: str) -> DataFrame:
    """Mates found by local alignment in the windows implied by their partner's near-best hits
    and the insert-size model, for pairs of the mate files without a proper placement."""
    from ..operators import pairing as P
    reads = cut_lineage(mate_file_reads(spark, root))
    genome = Genome(spark, root)
    mk = aligned_regions(reads, genome)
    m1, m2 = P.pair_candidates(mk, reads)
    model = cut_lineage(P.insert_model(m1, m2))
    pairs = cut_lineage(P.best_pairs(m1, m2, model))
    return P.rescue_mates(m1, m2, pairs, reads, model, genome.tiles, genome.lengths)


def _mate_files(reads: DataFrame, pairs: DataFrame) -> DataFrame:
    """Reads of two-file pairs with their pair key, from ``r1_path, r2_path`` of every pair of files."""
    sides = [reads.join(pairs.select(F.col(f"r{mate}_path").alias("path"), F.col("r1_path").alias("pair_path")), "path").withColumn("mate", F.lit(mate))
             for mate in (1, 2)]
    return sides[0].unionByName(sides[1]).withColumn("pair_id", F.col("read_id")).withColumn("library", F.col("read_group"))


def _backtrack_pairs(reads: DataFrame, pairs: DataFrame, tiles: DataFrame, kmers: DataFrame, budget: DataFrame, lengths: DataFrame):
    """Chosen hits, best pairs and rescued mates of paired reads (:func:`_mate_files`)."""
    from ..operators import backtrack as B
    hits = cut_lineage(B.bounded_hits(reads, tiles, kmers, budget))
    picked = cut_lineage(B.pick_hit(hits, reads, budget))
    model = cut_lineage(B.insert_model(picked, reads, pairs, lengths))
    best = cut_lineage(B.pair_hits(hits, picked, reads, pairs, model))
    return picked, best, cut_lineage(B.rescue_mates(hits, picked, best, reads, model, tiles, lengths))


def align_backtrack_paired(spark: SparkSession, root: str) -> DataFrame:
    """Old-style mate files aligned by bounded-edit search and paired (:func:`backtrack_paired_records`)."""
    reads, tiles, kmers, budget = _backtrack_inputs(spark, root)
    pairs = R.mate_file_pairs(I.manifest_latest(spark, root))
    return backtrack_paired_records(reads, pairs, tiles, kmers, budget, cut_lineage(G.contig_lengths(tiles)))


def backtrack_paired_records(reads: DataFrame, pairs: DataFrame, tiles: DataFrame, kmers: DataFrame, budget: DataFrame,
                             lengths: DataFrame) -> DataFrame:
    """SAM rows of paired short reads: each mate takes its hit from the best pair, else the place
    found beside its partner, else its own choice, with pair flags, RNEXT, PNEXT and TLEN."""
    from ..functions.dna import reverse_complement
    from ..operators import alignments as A
    from ..operators import backtrack as B
    from ..operators import pairing as P
    reads = cut_lineage(_mate_files(reads, pairs))
    picked, best, found = _backtrack_pairs(reads, pairs, tiles, kmers, budget, lengths)
    keys = reads.select(*KEY, *P.PAIR, "mate")
    side = lambda m: best.select(F.col("r1_path").alias("pair_path"), F.col("read_id").alias("pair_id"), F.lit(m).alias("mate"), "contig",
                                 F.col(f"is_rev{m}").alias("is_rev"), F.col(f"pos{m}").alias("pos"), F.col(f"mapq{m}").alias("mapq"))
    chosen = side(1).unionByName(side(2)).join(keys, [*P.PAIR, "mate"]).select(*KEY, "contig", "is_rev", "pos", "mapq")
    taken = chosen.select(*KEY).union(found.select(*KEY))
    own = picked.join(taken, KEY, "left_anti").select(*KEY, "contig", "is_rev", "pos", "mapq", "x0", "x1")
    final = cut_lineage(chosen.join(picked.select(*KEY, "x0", "x1"), KEY).unionByName(own))
    sam = B.to_sam(final, reads, tiles, budget).unionByName(B.rescued_to_sam(found, reads)).join(keys, KEY)
    proper = best.select(F.col("r1_path").alias("pair_path"), F.col("read_id").alias("pair_id")).union(found.select(*P.PAIR)).distinct()
    sam = cut_lineage(sam.join(proper.withColumn("proper", F.lit(A.PROPER)), P.PAIR, "left"))
    flag = F.col("flag") + A.PAIRED + F.when(F.col("mate") == 1, A.FIRST).otherwise(A.SECOND) + F.coalesce("proper", F.lit(0))
    sam = sam.withColumn("flag", flag.cast("int"))
    # Mate fields: the same rules as for existing paired alignments, keyed by pair.
    typed = sam.select(F.col("pair_path").alias("path"), F.col("pair_id").cast("string").alias("qname"), "flag", "rname", "pos", "cigar")
    mf = A.mate_fields(typed).select(F.col("path").alias("pair_path"), F.col("qname").cast("long").alias("pair_id"), "mate",
                                     *[F.col(c).alias("m_" + c) for c in ("rname", "pos", "flag", "rnext", "pnext", "tlen")])
    out = sam.join(mf, [*P.PAIR, "mate"], "left")
    turned = A.bit("flag", A.REVERSE) != A.bit("m_flag", A.REVERSE)  # an unmapped mate of a reverse hit
    fixed = {"flag": None, "rname": None, "pos": None, "rnext": "*", "pnext": 0, "tlen": 0}
    return out.select(*KEY, "qname", *[F.coalesce("m_" + c, c if v is None else F.lit(v)).alias(c) for c, v in fixed.items()], "mapq", "cigar",
                      F.when(turned, reverse_complement("seq")).otherwise(F.col("seq")).alias("seq"),
                      F.when(turned, F.reverse("qual")).otherwise(F.col("qual")).alias("qual"), "tags").select(*SAM_COLUMNS)


def _sw_pair_parts(reads: DataFrame, genome: Genome):
    """Resolved local hits of paired reads, rescued ones included, with the pairing tables."""
    from ..operators import pairing as P
    from ..operators import sw as W
    o = W.SW
    reads = cut_lineage(reads)
    m = cut_lineage(S.text_matches(reads, genome.tiles, genome.k))
    places = S.with_repeat_share(S.smem_places(m, S.super_maximal(m)))
    ch = cut_lineage(W.prune_weak_chains(CH.chain_weights(CH.chain_seeds(places, w=o.band))))
    reg = M.extend_chains(ch, reads, genome.tiles, genome.lengths, o)
    reg = reg.join(ch.select(*KEY, "chain_id", "n_seeds"), [*KEY, "chain_id"]).where(F.col("score") >= o.min_score)
    reg = cut_lineage(reg.join(genome.alt, "contig", "left").withColumn("is_alt", F.coalesce("is_alt", F.lit(False))))
    return reads, *P.pair_with_rescue(cut_lineage(W.judge_hits(reg)), reads, genome, W.judge_hits, o), o


def sw_pair_mates(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of local hits of the mate files chosen with an insert-size model from
    uniquely placed pairs, with any mate rescued by local alignment in the implied window."""
    from ..operators import pairing as P
    reads, marked, _, _, _, pairs, _ = _sw_pair_parts(mate_file_reads(spark, root), Genome(spark, root, k=SW_SEED))
    rescued = marked.where(F.col("chain_id") == P.RESCUED).join(reads.select(*KEY, *P.PAIR, "mate"), KEY)
    best_rescue = rescued.groupBy(*P.PAIR).agg(F.max_by(F.struct("mate", "contig", "is_rev", "rb", "score"), "score").alias("r"))
    out = pairs.join(best_rescue, ["pair_path", "pair_id"], "full_outer")
    return out.select("pair_path", "pair_id", "a_chain_id", "b_chain_id", "o", F.coalesce("proper", F.lit(False)).alias("proper"),
                      "pair_q", F.col("r.mate").alias("rescued_mate"), F.col("r.contig").alias("rescued_contig"),
                      F.col("r.is_rev").alias("rescued_rev"), F.col("r.rb").alias("rescued_rb"),
                      F.col("r.score").alias("rescued_score"))


def align_sw_paired(spark: SparkSession, root: str) -> DataFrame:
    """Mate files aligned by local alignment and paired (:func:`sw_paired_records`)."""
    return sw_paired_records(mate_file_reads(spark, root), Genome(spark, root, k=SW_SEED)).select(*SAM_COLUMNS)


def sw_paired_records(reads: DataFrame, genome: Genome) -> DataFrame:
    """SAM rows of paired reads by local alignment, missing mates sought beside their partner.
    Proper pairs take their chosen hits as primary with the MAPQ of the pair, and their other parts as supplementary rows; other reads keep their resolved hits."""
    from ..operators import pairing as P
    from ..operators import sw as W
    reads, marked, m1, m2, model, pairs, o = _sw_pair_parts(reads, genome)
    rec = marked.withColumn("mapq", W.sw_mapq(o)).withColumn("nth", F.col("rank") + 1) \
        .withColumn("kind", F.when(F.col("rank") == 0, "primary").otherwise("supplementary"))
    near = reads.join(P.close_pairs(m1, m2, model), P.PAIR, "left_semi").select(*KEY, F.lit(True).alias("near"))
    rec = rec.join(P.chosen_hits(pairs, reads), KEY, "left").join(near, KEY, "left")
    mine, paired = F.col("chain_id") == F.col("taken"), F.col("taken").isNotNull()
    better = P.pair_quality(o)
    records = (rec.where((F.col("parent") == -1) | F.coalesce(mine, F.lit(False))).withColumn("mapq", F.when(mine, better).otherwise(F.col("mapq")))
               .withColumn("nth", F.when(mine, 1).when(paired, F.col("nth") + 1).otherwise(F.col("nth")))
               .withColumn("kind", F.when(mine, "primary").when(paired, "supplementary").otherwise(F.col("kind")))
               .withColumn("proper", paired | F.col("near").isNotNull()).drop("taken", "pair_q", "near"))
    sam = M.format_sam(records, reads, None, soft_clip_supplementary=True, carry=("proper",))
    return P.pair_flags(sam, reads)


def backtrack_rescue(spark: SparkSession, root: str) -> DataFrame:
    """Mates of old-style pairs that are placed beside their partner by local alignment."""
    from ..operators import pairing as P
    reads, tiles, kmers, budget = _backtrack_inputs(spark, root)
    pairs = R.mate_file_pairs(I.manifest_latest(spark, root))
    reads = cut_lineage(_mate_files(reads, pairs))
    found = _backtrack_pairs(reads, pairs, tiles, kmers, budget, cut_lineage(G.contig_lengths(tiles)))[-1]
    return found.join(reads.select(*KEY, "mate"), KEY).select(*P.PAIR, "mate", "contig", "is_rev", "rb", "re", "score", "cigar", "nm", "md", "mapq")
