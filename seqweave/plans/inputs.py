"""Parsed inputs of a data folder, shared by the report and alignment jobs.

Every function takes the session and the folder holding the raw Parquet tables and
returns a lazily evaluated DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import genome as G
from ..sources import fasta, fastq, manifest, sam
from ..sources.tables import distinct_lines, lines, read_table


def genome_lines(spark: SparkSession, root: str, path: str | None = G.GENOME_PATH) -> DataFrame:
    df = lines(spark, root, "genome_lines")
    return df.where(F.col("path") == path) if path else df


def genome_records(spark, root, path=G.GENOME_PATH) -> DataFrame:
    return fasta.record_lengths(genome_lines(spark, root, path))


def alt_map(spark, root) -> tuple[DataFrame, DataFrame]:
    """(records, headers) of the ALT-to-primary SAM map."""
    df = read_table(spark, root, "alt_map_lines").withColumn("path", F.lit("alt_map")).dropDuplicates(["line_no"])
    rec, head, _ = sam.parse_sam(df)
    return rec, head


def alt_names(spark, root) -> DataFrame:
    return alt_map(spark, root)[0].select(F.col("qname").alias("name")).distinct()


def contig_pieces(spark, root, path=G.GENOME_PATH) -> DataFrame:
    raw = read_table(spark, root, "genome_lines")
    # Copies of a line are equal, so the few header lines are picked before copies are removed.
    heads = distinct_lines(raw.where(F.col("line").startswith(">") & (F.col("path") == path if path else F.lit(True))))
    return G.contig_pieces(fasta.fasta_pieces(genome_lines(spark, root, path)), fasta.fasta_headers(heads))


def genome_tiles(spark, root, path=G.GENOME_PATH, width=G.TILE, overlap=G.OVERLAP) -> DataFrame:
    return G.tiles(contig_pieces(spark, root, path), width, overlap)


def manifest_latest(spark, root, files: DataFrame | None = None) -> DataFrame:
    """One row per file of the manifest, or of ``files``, some rows of it."""
    return manifest.latest_deliveries(read_table(spark, root, "read_files") if files is None else files)


def fastq_records(spark, root, files: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(reads, rejects) of every FASTQ file named in the manifest, or in ``files``."""
    files = manifest.files_of_format(read_table(spark, root, "read_files") if files is None else files, "fastq")
    rl = read_table(spark, root, "read_lines").join(files, "path", "left_semi")
    return fastq.parse_fastq(rl)


def reads_with_delivery(spark, root, files: DataFrame | None = None) -> DataFrame:
    """FASTQ reads joined with the latest delivery row of their file (the manifest has one
    row per file, far smaller than the reads; broadcast by the planner when it fits)."""
    reads, _ = fastq_records(spark, root, files)
    latest = manifest_latest(spark, root, files).select(
        "path", "layout", "mate", "quality_offset", "read_group", "sample", "library", "platform",
        "platform_unit", "delivered_at")
    return reads.join(latest, "path")


def sam_records(spark, root, path_like: str = "aln/%") -> DataFrame:
    rec, _, _ = sam.parse_sam(lines(spark, root, "sam_lines", path_like))
    return rec


def sam_parts(spark, root, path_like: str = "aln/%"):
    return sam.parse_sam(lines(spark, root, "sam_lines", path_like))
