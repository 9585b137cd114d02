"""Reports over alignment (SAM) tables, the ALT map and HLA files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import cigar as C
from ..operators import alignments as A
from ..operators import alt as ALT
from ..operators import coverage, duplicates
from ..operators import hla as H
from ..sources import sam
from ..sources.tables import lines, read_table
from ..session import cut_lineage, fresh_folder
from . import inputs as I

RECORD_COLUMNS = ["path", "line_no", "qname", "flag", "rname", "pos", "mapq", "cigar", "rnext", "pnext", "tlen",
                  "seq", "qual", "tags"]


def read_sam_files(spark: SparkSession, root: str, headers_out: str | None = None,
                   rejects_out: str | None = None) -> DataFrame:
    """Typed SAM records of every SAM file; header lines and short records are written
    to their own tables, by default in new folders beside the checkpoints."""
    rec, head, rej = I.sam_parts(spark, root, "%")
    head.write.parquet(headers_out or fresh_folder(spark, "sam-headers"))
    rej.write.parquet(rejects_out or fresh_folder(spark, "sam-rejects"))
    return rec.select(*RECORD_COLUMNS)


def read_sam_headers(spark: SparkSession, root: str) -> DataFrame:
    """Typed header lines with the header block they belong to."""
    _, head, _ = I.sam_parts(spark, root, "%")
    return sam.parse_headers(head)


def alignment_span_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Genome end, read length, clips and a simple score per mapped record."""
    return A.span_metrics(I.sam_records(spark, root))


def alignment_flag_summary(spark: SparkSession, root: str) -> DataFrame:
    """Record counts per read group by kind."""
    return A.flag_summary(I.sam_records(spark, root))


def coordinate_sort(spark: SparkSession, root: str) -> DataFrame:
    """Records of each file in coordinate order with their ordinal."""
    rec, head, _ = I.sam_parts(spark, root)
    return A.coordinate_sort(rec, A.contig_ranks(sam.parse_headers(head)))


def genome_depth_track(spark: SparkSession, root: str) -> DataFrame:
    """Read depth of every alignment file along all contigs of its header."""
    rec, head, _ = I.sam_parts(spark, root)
    tags = sam.parse_headers(head).where("type = 'SQ'").select("path", F.col("tags")["SN"].alias("contig"), F.col("tags")["LN"].try_cast("int").alias("length"))
    return coverage.depth_runs(rec, tags.groupBy("path", "contig").agg(F.max("length").alias("length")).where("length > 0"))


def call_snv_genotypes(spark: SparkSession, root: str) -> DataFrame:
    """Single-base genotypes of every alignment file that differ from the genome."""
    return coverage.snv_genotypes(I.sam_records(spark, root), I.genome_tiles(spark, root, None))


def cohort_snv_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Frequency of every single-base variant over all alignment files, each a sample."""
    files = lines(spark, root, "sam_lines", "aln/%").select("path").distinct().count()
    return coverage.cohort_frequencies(coverage.genotypes(I.sam_records(spark, root), I.genome_tiles(spark, root, None)), files)


def validate_alignment_files(spark: SparkSession, root: str) -> DataFrame:
    """Every faulty record of every SAM file with what is wrong with it."""
    from ..operators.validation import find_problems
    from .genome_jobs import recompute_nm_md
    return find_problems(lines(spark, root, "sam_lines"), recompute_nm_md(spark, root).select("path", "line_no", "nm"))


def mark_duplicates(spark: SparkSession, root: str, counts_out: str | None = None) -> DataFrame:
    """Every record with its duplicate flag; templates and duplicates are counted per library
    in a table of their own, by default in a new folder beside the checkpoints."""
    rec, head, _ = I.sam_parts(spark, root)
    return flag_duplicates(rec, sam.parse_headers(head), counts_out)


def flag_duplicates(rec: DataFrame, headers: DataFrame, counts_out: str | None = None) -> DataFrame:
    """:func:`mark_duplicates` for any table of SAM records and the typed headers of their files."""
    groups = headers.where("type = 'RG'").groupBy("path", F.col("tags")["ID"].alias("read_group")).agg(F.min(F.col("tags")["LB"]).alias("lb"))
    templates = cut_lineage(duplicates.judge_templates(duplicates.with_library(rec, groups)))
    (templates.groupBy("library").agg(F.count("*").alias("templates"), F.count_if("duplicate").alias("duplicates"))
     .write.parquet(counts_out or fresh_folder(rec.sparkSession, "duplicate-counts")))
    return duplicates.flag_records(duplicates.with_library(rec, groups), templates)


def split_xa_alternatives(spark: SparkSession, root: str) -> DataFrame:
    """Records plus one secondary row per XA alternative."""
    return A.split_xa(I.sam_records(spark, root))


def alignments_to_reads(spark: SparkSession, root: str, which: int = 1) -> DataFrame:
    """Reads recovered from records of mate ``which`` (1, 2, or 0 for unpaired)."""
    return A.alignments_to_reads(I.sam_records(spark, root), which)


def mate_fields(spark: SparkSession, root: str) -> DataFrame:
    """Recomputed mate fields of primary paired records."""
    return A.mate_fields(I.sam_records(spark, root))


def insert_size_model(spark: SparkSession, root: str) -> DataFrame:
    """Insert-size statistics per read group and orientation."""
    return A.insert_size_model(A.insert_distances(I.sam_records(spark, root)))


def read_alt_map(spark: SparkSession, root: str) -> DataFrame:
    """The ALT map as one row per CIGAR block."""
    rec, _ = I.alt_map(spark, root)
    return ALT.alt_blocks(rec).drop("alt_len")


def read_exon_bed(spark: SparkSession, root: str, gene: str = "HLA-A") -> DataFrame:
    """Distinct exon intervals of one gene."""
    ex = read_table(spark, root, "exon_regions").where(F.col("gene") == gene)
    return ex.select("chrom", "chrom_start", "chrom_end", "gene").dropDuplicates(["chrom", "chrom_start", "chrom_end"])


def _alt_contigs(spark, root) -> DataFrame:
    return I.alt_names(spark, root)


def lift_alt_hits(spark: SparkSession, root: str) -> DataFrame:
    """Hits on ALT contigs (records and XA entries) lifted to primary coordinates."""
    rec, _ = I.alt_map(spark, root)
    blocks = ALT.alt_blocks(rec)
    hits = ALT.alt_hits(I.sam_records(spark, root), _alt_contigs(spark, root))
    return ALT.lift_hits(hits, blocks).select("path", "line_no", "alt", "alt_start", "alt_end", "rname",
                                              "lifted_start", "lifted_end", "lifted_rev")


def allele_genes(spark, root) -> DataFrame:
    return read_table(spark, root, "exon_regions").select(F.col("chrom").alias("name"), "gene").distinct()


def reads_by_hla_gene(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Reads whose direct, XA or lifted hits overlap an HLA gene region; written
    partitioned by gene to ``out``, by default a new folder beside the checkpoints."""
    rec = I.sam_records(spark, root)
    amap, _ = I.alt_map(spark, root)
    blocks = ALT.alt_blocks(amap)
    direct = rec.where(~A.bit("flag", A.UNMAPPED) & (F.col("cigar") != "*")).select(
        "path", "qname", "rname", (F.col("pos") - 1).alias("start"),
        (F.col("pos") - 1 + C.ref_length(C.cigar_ops("cigar"))).alias("end"))
    xa = rec.where(F.col("tags")["XA"].isNotNull()).select(
        "path", "qname", F.explode(F.regexp_extract_all(sam.tag_value("XA"), F.lit("([^;]+);"), 1)).alias("e"))
    p = F.split("e", ",")
    xs = F.abs(F.substring(F.get(p, 1), 2, 20).try_cast("int")) - 1
    xa = xa.select("path", "qname", F.get(p, 0).alias("rname"), xs.alias("start"), (xs + C.ref_length(C.cigar_ops(F.get(p, 2)))).alias("end"))
    lifted = ALT.lift_hits(ALT.alt_hits(rec, _alt_contigs(spark, root)), blocks).where(F.col("rname").isNotNull()) \
        .select("path", "qname", "rname", F.col("lifted_start").alias("start"), F.col("lifted_end").alias("end"))
    spans = direct.unionByName(xa).unionByName(lifted)
    lengths = I.genome_records(spark, root, "ref/hla_alleles.fa").select("name", "length")
    regions = ALT.gene_regions(blocks, allele_genes(spark, root), lengths)
    res = ALT.reads_by_gene(spans, regions)
    out = out or fresh_folder(spark, "reads-by-gene")
    res.write.partitionBy("gene").parquet(out)
    return spark.read.schema(res.schema).parquet(out).select(res.columns)


def select_contigs_on_exons(spark: SparkSession, root: str, gene: str | None = None, min_ovlp: int = 30) -> DataFrame:
    """Assembled contigs whose best hit covers an exon of their gene (one gene, or every
    gene when ``gene`` is None) by at least ``min_ovlp`` bases and is not tied."""
    rec = I.sam_records(spark, root, "hla/%.ctg.sam")
    ex = read_table(spark, root, "exon_regions")
    if gene is not None:
        rec = rec.where(H.gene_of_path() == gene)
        ex = ex.where(F.col("gene") == gene)
    return H.select_contigs_on_exons(rec, ex, min_ovlp)


def sam_header_lines(spark: SparkSession, root: str, read_group: str | None = None,
                     program: str = "seqweave", command_line: str = "seqweave align") -> DataFrame:
    """The SAM header of an alignment run: @SQ per genome contig (AH:* on ALT contigs),
    then @RG of one read group, then @PG."""
    from ..operators.sam_output import header_lines
    latest = I.manifest_latest(spark, root)
    if read_group is None:
        row = latest.where(F.col("format") == "fastq").agg(F.min("read_group").alias("rg")).first()
        read_group = row["rg"]
    rg = latest.where(F.col("read_group") == read_group).orderBy("path").limit(1)
    contigs = I.genome_records(spark, root).join(
        _alt_contigs(spark, root).withColumn("is_alt", F.lit(True)), "name", "left")
    return header_lines(contigs, rg, program, command_line)


def _exon_hits(spark: SparkSession, root: str) -> DataFrame:
    rec, head, _ = sam.parse_sam(lines(spark, root, "exon_hit_lines"))
    return H.exon_hits(rec, sam.parse_headers(head))


def perfect_alleles(spark: SparkSession, root: str) -> DataFrame:
    """HLA alleles whose primary exons are covered by error-free hits, per sample and
    gene, with the contigs that disagree with them."""
    return H.perfect_alleles(_exon_hits(spark, root))


def call_hla_genotypes(spark: SparkSession, root: str) -> DataFrame:
    """Best allele pairs per sample and gene from exon hit costs."""
    return H.choose_genotypes(cut_lineage(_exon_hits(spark, root)))


def hla_typing(spark: SparkSession, root: str) -> DataFrame:
    """HLA typing per sample: contigs selected on exons, then the best allele pairs from
    the exon hits on those contigs only."""
    chosen = select_contigs_on_exons(spark, root).select(
        H.sample_of_path().alias("sample"), F.col("qname").alias("contig"))
    hits = _exon_hits(spark, root).join(chosen, ["sample", "contig"], "left_semi")
    return H.choose_genotypes(cut_lineage(hits))


def _alt_adjusted(every: DataFrame, spark: SparkSession, root: str):
    """Primary ones of the records with their XA hits, lifted, scored and grouped; returns
    the per-hit table and the adjustment."""
    rec = every.where(A.is_primary() & ~A.bit("flag", A.UNMAPPED) & (F.col("cigar") != "*"))
    amap, _ = I.alt_map(spark, root)
    blocks = ALT.alt_blocks(amap)
    alts = _alt_contigs(spark, root).select(F.col("name").alias("rname0"), F.lit(True).alias("is_alt"))
    x = A.split_xa(rec)
    x = x.withColumn("ops", C.cigar_ops("cigar"))
    gap_bases = C.sum_ops(F.col("ops"), "ID")
    score = C.sum_ops(F.col("ops"), "M") - 5 * (F.coalesce("nm", F.lit(0)) - gap_bases) - 6 * C.count_ops(F.col("ops"), "ID") - gap_bases
    x = x.select("path", "line_no", "alt_index", "qname", F.col("rname").alias("rname0"), (F.col("pos") - 1).alias("s0"),
                 (F.col("pos") - 1 + C.ref_length(F.col("ops"))).alias("e0"), score.alias("score"),
                 A.bit("flag", A.REVERSE).alias("is_rev"), "mapq", "cigar", "flag")
    x = x.join(alts, "rname0", "left").withColumn("is_alt", F.coalesce("is_alt", F.lit(False)))
    lift_in = x.where("is_alt").select("path", "line_no", "alt_index", "qname", F.col("rname0").alias("alt"),
                                       F.col("s0").alias("alt_start"), F.col("e0").alias("alt_end"), "is_rev")
    lifted = ALT.lift_hits(lift_in, blocks, carry=("alt_index",)).select(
        "path", "line_no", "alt_index", F.col("rname").alias("l_rname"), F.col("lifted_start").alias("l_s"), F.col("lifted_end").alias("l_e"))
    x = x.join(lifted, ["path", "line_no", "alt_index"], "left")
    hits = x.select("path", "line_no", "alt_index", "qname", "rname0", "s0", "is_alt", "is_rev", "score", "mapq", "cigar", "flag",
                    F.coalesce("l_rname", "rname0").alias("rname"), F.coalesce("l_s", "s0").alias("start"),
                    F.coalesce("l_e", "e0").alias("end"))
    adj = ALT.adjust_alt_mapq(hits, ["path", "line_no"])
    return hits, adj


def adjust_alt_mapq(spark: SparkSession, root: str) -> DataFrame:
    """All records, the mapped primary ones with MAPQ re-estimated between groups of hits that
    overlap after lifting ALT hits to the primary assembly (om keeps the old value), plus one
    ALT supplementary row per XA hit on an ALT contig in the reported hit's group.  Unmapped,
    secondary and supplementary records stay as they are, with a null om."""
    return adjust_records(I.sam_records(spark, root), spark, root)


def adjust_records(rec: DataFrame, spark: SparkSession, root: str) -> DataFrame:
    """:func:`adjust_alt_mapq` for any table of typed SAM records keyed by ``path, line_no``."""
    hits, adj = _alt_adjusted(rec, spark, root)
    main = rec.select("path", "line_no", "qname", "flag", "rname", "pos", "cigar", F.col("mapq").alias("own")).join(
        adj, ["path", "line_no"], "left").select(
        "path", "line_no", F.lit(0).alias("alt_index"), "qname", "flag", "rname", "pos", "cigar",
        F.coalesce("mapq", "own").alias("mapq"), "om")
    members = ALT.group_lifted_hits(hits, ["path", "line_no"])
    supp = members.join(adj.select("path", "line_no", F.col("grp").alias("rep_grp"), F.col("mapq").alias("new_mapq")),
                        ["path", "line_no"]).where((F.col("grp") == F.col("rep_grp")) & F.col("is_alt") & (F.col("alt_index") > 0))
    supp = supp.select("path", "line_no", "alt_index", "qname",
                       (F.lit(2048) + F.when(F.col("is_rev"), 16).otherwise(0)).cast("int").alias("flag"),
                       F.col("rname0").alias("rname"), (F.col("s0") + 1).cast("int").alias("pos"), "cigar",
                       F.col("new_mapq").alias("mapq"), F.lit(None).cast("int").alias("om"))
    return main.unionByName(supp)


def postalt_process(spark: SparkSession, root: str) -> DataFrame:
    """ALT-aware post-processing: adjusted records and ALT supplementary rows, each with
    the HLA genes its read is routed to."""
    adj = adjust_alt_mapq(spark, root)
    genes = reads_by_hla_gene(spark, root).groupBy("path", "qname").agg(F.array_sort(F.collect_set("gene")).alias("genes"))
    return adj.join(genes, ["path", "qname"], "left").withColumn("genes", F.coalesce("genes", F.array().cast("array<string>")))
