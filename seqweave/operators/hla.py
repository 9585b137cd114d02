"""HLA typing from assembled contigs and exon hits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import cigar as C
from ..session import cut_lineage
from ..sources.sam import tag_int
from .alignments import UNMAPPED, bit

MIN_OVERLAP = 30


def gene_of_path(path="path"):
    """Gene named in an ``hla/<sample>.<gene>.<kind>.sam`` path."""
    return F.regexp_extract(F.col(path), r"^hla/[^/]*\.(HLA-[^.]+)\.[a-z]+\.sam$", 1)


def sample_of_path(path="path"):
    return F.regexp_extract(F.col(path), r"^hla/([^/]*)\.HLA-[^.]+\.[a-z]+\.sam$", 1)


def select_contigs_on_exons(ctg_records: DataFrame, exons: DataFrame, min_ovlp: int = MIN_OVERLAP) -> DataFrame:
    """Contigs (path, qname) whose best-AS record overlaps an exon of the file's gene by
    at least ``min_ovlp`` bases and none of whose records has AS equal to XS."""
    m = ctg_records.where(~bit("flag", UNMAPPED) & (F.col("cigar") != "*")).select(
        "path", "qname", "rname", (F.col("pos") - 1).alias("s"),
        (F.col("pos") - 1 + C.sum_ops(C.cigar_ops("cigar"), "MD")).alias("e"),
        tag_int("AS").alias("as_"), tag_int("XS").alias("xs"), gene_of_path().alias("gene"))
    ex = exons.select(F.col("chrom").alias("rname"), "gene", F.col("chrom_start").alias("es"),
                      F.col("chrom_end").alias("ee")).distinct()
    ov = m.join(ex, ["rname", "gene"], "left").withColumn(
        "ov", F.greatest(F.least("e", "ee") - F.greatest("s", "es"), F.lit(0)))
    per = ov.groupBy("path", "qname", "rname", "s", "e", "as_", "xs").agg(F.coalesce(F.max("ov"), F.lit(0)).alias("ov"))
    w = Window.partitionBy("path", "qname")
    per = per.withColumn("best_as", F.max("as_").over(w)).withColumn(
        "tied", F.max(F.when(F.col("as_") == F.col("xs"), 1).otherwise(0)).over(w))
    best = per.where((F.col("as_") == F.col("best_as")) & (F.col("tied") == 0))
    return best.groupBy("path", "qname").agg(F.max("ov").alias("ov")).where(F.col("ov") >= min_ovlp).select("path", "qname")


NO_HIT = 255
MAX_CONTIG_COST = 5
MAX_INCONSISTENT = 0.33


def exon_hits(records: DataFrame, headers_typed: DataFrame) -> DataFrame:
    """Exon-to-contig hits of ``hla/<sample>.<gene>.exon.sam`` files: sample, gene,
    allele, exon, contig, cost (NM plus clipping that had room on the contig), aligned
    bases, error_free (NM 0, no clipping)."""
    lengths = headers_typed.where(F.col("type") == "SQ").select(
        "path", F.col("tags")["SN"].alias("rname"), F.col("tags")["LN"].cast("int").alias("clen"))
    m = records.where(~bit("flag", UNMAPPED) & (F.col("cigar") != "*")).withColumn("ops", C.cigar_ops("cigar"))
    m = m.join(lengths, ["path", "rname"], "left")
    ref_end = F.col("pos") - 1 + C.ref_length(F.col("ops"))
    cl, cr = C.clip_left(F.col("ops")), C.clip_right(F.col("ops"))
    unexplained = F.least(cl, F.col("pos") - 1) + F.greatest(F.least(cr, F.coalesce(F.col("clen"), ref_end) - ref_end), F.lit(0))
    nm = F.coalesce(tag_int("NM"), F.lit(0))
    return m.select(sample_of_path().alias("sample"), gene_of_path().alias("gene"),
                    F.regexp_extract("qname", r"^(.*)_([0-9]+)$", 1).alias("allele"),
                    F.regexp_extract("qname", r"^(.*)_([0-9]+)$", 2).cast("int").alias("exon"),
                    F.col("rname").alias("contig"), (nm + unexplained).cast("int").alias("cost"),
                    C.sum_ops(F.col("ops"), "M").alias("aligned"), ((nm == 0) & (cl == 0) & (cr == 0)).alias("error_free"))


def primary_exons(hits: DataFrame) -> DataFrame:
    """sample, gene, exon for the exons hit by the largest number of alleles."""
    n = hits.groupBy("sample", "gene", "exon").agg(F.countDistinct("allele").alias("n"))
    w = Window.partitionBy("sample", "gene")
    return n.withColumn("top", F.max("n").over(w)).where(F.col("n") == F.col("top")).select("sample", "gene", "exon")


def perfect_alleles(hits: DataFrame) -> DataFrame:
    """Alleles whose primary exons all have an error-free hit on the sample's contigs
    (relational division by counting), with the contigs that carry hits of the allele on
    those exons but none error-free: sample, gene, allele, disagreeing (sorted contigs)."""
    prim = primary_exons(hits)
    n_prim = prim.groupBy("sample", "gene").agg(F.count(F.lit(1)).alias("n_prim"))
    h = hits.join(prim, ["sample", "gene", "exon"])
    ok = h.where("error_free").select("sample", "gene", "allele", "exon").distinct() \
        .groupBy("sample", "gene", "allele").agg(F.count(F.lit(1)).alias("n_ok"))
    perfect = ok.join(n_prim, ["sample", "gene"]).where(F.col("n_ok") == F.col("n_prim")).select("sample", "gene", "allele")
    per_contig = h.groupBy("sample", "gene", "allele", "contig").agg(F.max(F.col("error_free").cast("int")).alias("any_ok"))
    bad = per_contig.where(F.col("any_ok") == 0).groupBy("sample", "gene", "allele").agg(
        F.array_sort(F.collect_set("contig")).alias("disagreeing"))
    return perfect.join(bad, ["sample", "gene", "allele"], "left").withColumn(
        "disagreeing", F.coalesce("disagreeing", F.array().cast("array<string>")))


def consistent_hits(hits: DataFrame, max_inconsistent: float) -> DataFrame:
    """Hits of perfect alleles (:func:`perfect_alleles`) on the contigs that agree with them.

    A contig with hits on primary exons agrees when a perfect allele has an error-free one there.
    Genes where the others hold ``max_inconsistent`` or more of the bases aligned to primary
    exons are left out: their sample isn't explained by perfect alleles."""
    prim = primary_exons(hits)
    perfect = perfect_alleles(hits).select("sample", "gene", "allele", F.lit(True).alias("perfect"))
    on_primary = hits.join(prim, ["sample", "gene", "exon"]).join(perfect, ["sample", "gene", "allele"], "left")
    agrees = F.max((F.coalesce("perfect", F.lit(False)) & F.col("error_free")).cast("int"))
    contigs = on_primary.groupBy("sample", "gene", "contig", "exon").agg(F.max("aligned").alias("aligned"), agrees.alias("agrees")) \
        .groupBy("sample", "gene", "contig").agg(F.sum("aligned").alias("aligned"), F.max("agrees").alias("agrees"))
    gene = Window.partitionBy("sample", "gene")
    against = F.sum(F.when(F.col("agrees") == 0, F.col("aligned")).otherwise(0)).over(gene) / F.sum("aligned").over(gene)
    contigs = contigs.withColumn("against", against)
    explained = contigs.where(F.col("against") < max_inconsistent).select("sample", "gene").distinct()
    return hits.join(perfect.drop("perfect"), ["sample", "gene", "allele"], "left_semi").join(explained, ["sample", "gene"], "left_semi") \
        .join(contigs.where("agrees = 0"), ["sample", "gene", "contig"], "left_anti")


def choose_genotypes(hits: DataFrame, max_delta: int = 1, max_inconsistent: float = MAX_INCONSISTENT) -> DataFrame:
    """:func:`call_genotypes` over all hits and again over :func:`consistent_hits`; a gene takes
    the second result where its best pair costs less on the primary exons, or as much there and
    less in total."""
    keys = ["sample", "gene"]
    prim = cut_lineage(primary_exons(hits))
    first = cut_lineage(call_genotypes(hits, max_delta, prim))
    again = cut_lineage(call_genotypes(cut_lineage(consistent_hits(hits, max_inconsistent)), max_delta, prim))
    cost = lambda calls, name: calls.groupBy(*keys).agg(F.min(F.struct("primary_cost", "total_cost")).alias(name))
    cheaper = cost(first, "one").join(cost(again, "two"), keys).where("two < one").select(*keys)
    return first.join(cheaper, keys, "left_anti").unionByName(again.join(cheaper, keys, "left_semi"))


def call_genotypes(hits: DataFrame, max_delta: int = 1, primary: DataFrame | None = None) -> DataFrame:
    """Allele pairs that best explain the sample's contigs per gene.

    Cost of an allele on a contig: the sum over the exons seen on that contig of its least
    hit cost (255 without a hit).  Contigs whose best cost exceeds 5, or whose longest match
    is both under 50 bases and under 80% of the sample's longest, are left out.  A pair
    (allele1 <= allele2, a theta self-join within sample and gene) costs the sum over contigs
    of its cheaper allele, first on the primary exons, then on all exons; two different
    alleles pay 255 more when one of them is cheaper on every contig.  Pairs within
    ``max_delta`` of the best total are returned with their rank.  ``primary`` replaces the
    primary exons that the hits themselves suggest."""
    prim = (primary_exons(hits) if primary is None else primary).withColumn("is_primary", F.lit(True))
    h = hits.join(prim, ["sample", "gene", "exon"], "left").withColumn("is_primary", F.coalesce("is_primary", F.lit(False)))
    best = h.groupBy("sample", "gene", "allele", "contig", "exon", "is_primary").agg(F.min("cost").alias("cost"))
    cstat = h.groupBy("sample", "gene", "contig").agg(F.min("cost").alias("best"), F.max("aligned").alias("match"))
    cstat = cstat.withColumn("longest", F.max("match").over(Window.partitionBy("sample", "gene")))
    keep = cstat.where((F.col("best") <= MAX_CONTIG_COST) & ~((F.col("match") < 50) & (F.col("match") < 0.8 * F.col("longest")))) \
        .select("sample", "gene", "contig")
    exons_on = best.join(keep, ["sample", "gene", "contig"]).select("sample", "gene", "contig", "exon", "is_primary").distinct()
    alleles = hits.select("sample", "gene", "allele").distinct()
    grid = exons_on.join(alleles, ["sample", "gene"])
    cost = grid.join(best.drop("is_primary"), ["sample", "gene", "allele", "contig", "exon"], "left") \
        .withColumn("cost", F.coalesce("cost", F.lit(NO_HIT)))
    per = cost.groupBy("sample", "gene", "allele", "contig").agg(
        F.sum(F.when(F.col("is_primary"), F.col("cost")).otherwise(0)).alias("cp"), F.sum("cost").alias("ct"))
    a = per.select("sample", "gene", "contig", F.col("allele").alias("allele1"), F.col("cp").alias("cp1"), F.col("ct").alias("ct1"))
    b = per.select("sample", "gene", "contig", F.col("allele").alias("allele2"), F.col("cp").alias("cp2"), F.col("ct").alias("ct2"))
    pairs = a.join(b, ["sample", "gene", "contig"]).where(F.col("allele1") <= F.col("allele2"))
    g = pairs.groupBy("sample", "gene", "allele1", "allele2").agg(
        F.sum(F.least("cp1", "cp2")).alias("primary_cost"), F.sum(F.least("ct1", "ct2")).alias("total_cost"),
        F.min((F.col("ct1") <= F.col("ct2")).cast("int")).alias("first_all"),
        F.min((F.col("ct2") <= F.col("ct1")).cast("int")).alias("second_all"))
    lone = (F.col("allele1") != F.col("allele2")) & ((F.col("first_all") == 1) | (F.col("second_all") == 1))
    g = g.withColumn("total_cost", (F.col("total_cost") + F.when(lone, NO_HIT).otherwise(0)).cast("long")) \
        .withColumn("primary_cost", (F.col("primary_cost") + F.when(lone, NO_HIT).otherwise(0)).cast("long"))
    w = Window.partitionBy("sample", "gene")
    g = g.withColumn("best_primary", F.min("primary_cost").over(w))
    g = g.where(F.col("primary_cost") <= F.col("best_primary") + max_delta)
    g = g.withColumn("best_total", F.min("total_cost").over(w)).where(F.col("total_cost") <= F.col("best_total") + max_delta)
    g = g.withColumn("rank", F.dense_rank().over(w.orderBy("total_cost", "primary_cost")))
    return g.select("sample", "gene", "allele1", "allele2", "primary_cost", "total_cost", F.col("rank").cast("int"))
