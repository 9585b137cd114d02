"""Read preparation: cleaning, filtering, barcodes, trimming, strands and pairing.

Inputs are FASTQ reads (``path, read_id, name, comment, seq, qual``) joined with their
latest manifest row (``layout, mate, quality_offset, read_group`` ...).  Per-read steps are
narrow projections; pairing steps are equi-joins on the record ordinal, never on how a
file happens to be split.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from ..functions.dna import fold_bases, phred64_to_33, reverse_complement
from ..functions.ordered import last_marker, prefix_sum

MIN_TRIM_LEN = 35
BARCODE_LOW_QUAL = 13


def strip_mate_suffix(name, backtrack: bool = False) -> Column:
    c = F.col(name) if isinstance(name, str) else name
    return F.regexp_replace(c, "/[12]$" if backtrack else "/[0-9]$", "")


def normalize_reads(reads: DataFrame, backtrack: bool = False) -> DataFrame:
    """Strip a trailing /digit from names, fold bases to upper-case ACGTN and shift
    Phred+64 qualities to Phred+33."""
    q = F.when(F.col("quality_offset") == 64, phred64_to_33("qual")).otherwise(F.col("qual"))
    return reads.withColumn("name", strip_mate_suffix("name", backtrack)) \
        .withColumn("seq", fold_bases("seq")).withColumn("qual", q)


def mate_file_pairs(latest: DataFrame) -> DataFrame:
    """Mate-file pairs from the manifest: r1_path, r2_path, read_group."""
    p = latest.where(F.col("layout") == "paired")
    m1 = p.where(F.col("mate") == 1).select(F.col("path").alias("r1_path"), "read_group")
    m2 = p.where(F.col("mate") == 2).select(F.col("path").alias("r2_path"), "read_group")
    return m1.join(m2, "read_group")


def partner_paths(latest: DataFrame) -> DataFrame:
    """path -> partner_path for both files of each mate pair."""
    pr = mate_file_pairs(latest)
    return pr.select(F.col("r1_path").alias("path"), F.col("r2_path").alias("partner_path")).unionByName(
        pr.select(F.col("r2_path").alias("path"), F.col("r1_path").alias("partner_path")))


def casava_filtered(comment="comment") -> Column:
    c = F.col(comment)
    return c.isNotNull() & (F.instr(c, ":") > 0) & (F.substring(c, F.instr(c, ":") + 1, 1) == "Y")


def drop_casava_filtered(reads: DataFrame, latest: DataFrame) -> DataFrame:
    """Remove reads whose Casava comment flags them as filtered, and their mates in the
    partner file (a left-anti join on ``(path, read_id)``)."""
    bad = reads.where(casava_filtered()).select("path", "read_id")
    bad_mates = bad.join(partner_paths(latest), "path").select(F.col("partner_path").alias("path"), "read_id")
    return reads.join(bad.unionByName(bad_mates), ["path", "read_id"], "left_anti")


def extract_barcodes(reads: DataFrame, latest: DataFrame, n: int) -> DataFrame:
    """Move the first ``n`` bases into ``barcode`` (lower case where quality < 13 after
    the Phred+64 shift); drop reads of length <= n.  Mates of a paired file pair carry
    the mate-1 barcode followed by the mate-2 barcode."""
    if not 1 <= n <= 63:
        raise ValueError("barcode length must be within 1..63")
    q = F.when(F.col("quality_offset") == 64, phred64_to_33("qual")).otherwise(F.col("qual"))
    r = reads.withColumn("q33", q).where(F.length("seq") > n)
    own = F.array_join(F.zip_with(F.split(F.substring("seq", 1, n), ""), F.split(F.substring("q33", 1, n), ""),
                                  lambda b, qc: F.when(F.ascii(qc) - 33 < BARCODE_LOW_QUAL, F.lower(b)).otherwise(b)), "")
    r = r.select("path", "read_id", own.alias("own_bc"), F.expr(f"substring(seq, {n + 1})").alias("seq"),
                 F.expr(f"substring(q33, {n + 1})").alias("qual"))
    pairs = mate_file_pairs(latest)
    m1 = r.join(pairs.select(F.col("r1_path").alias("path"), "r2_path"), "path")
    m2 = r.select(F.col("path").alias("r2_path"), "read_id", F.col("own_bc").alias("bc2"))
    joint = m1.join(m2, ["r2_path", "read_id"], "left").select(
        "path", "r2_path", "read_id", F.concat(F.col("own_bc"), F.coalesce("bc2", F.lit(""))).alias("pair_bc"))
    both = joint.select("path", "read_id", "pair_bc").unionByName(
        joint.select(F.col("r2_path").alias("path"), "read_id", "pair_bc"))
    return r.join(both, ["path", "read_id"], "left").select(
        "path", "read_id", F.coalesce("pair_bc", "own_bc").alias("barcode"), "seq", "qual")


def kept_length(scores: np.ndarray, q: int) -> int:
    """Kept length after quality-trimming the 3' end by the running-sum rule: walking
    from the last base down to base 36, add q - quality; stop once the sum is negative;
    cut where it first reached its maximum.  Reads of length <= 35 are kept whole."""
    total = np.cumsum(q - scores[:MIN_TRIM_LEN - 1:-1] if len(scores) > MIN_TRIM_LEN else [-1])
    total = total[:int((total < 0).argmax())] if (total < 0).any() else total
    return len(scores) - 1 - int(total.argmax()) if len(total) and total.max() > 0 else len(scores)


def trimmed_length(qual: Column, offset: Column, q: int) -> Column:
    """:func:`kept_length` of quality strings whose characters lie ``offset`` above their scores."""
    @pandas_udf("int")
    def trim(quals: pd.Series, offsets: pd.Series) -> pd.Series:
        return pd.Series([None if text is None else kept_length(np.frombuffer(text.encode("utf-32-le"), np.int32) - int(off), q)
                          for text, off in zip(quals, offsets)], dtype="Int32")
    return trim(qual, offset)


def trim_read_ends(reads: DataFrame, q: int = 20, carry: tuple[str, ...] = ()) -> DataFrame:
    """path, read_id, length (kept), clip_len (bases removed) and the columns ``carry``."""
    off = F.coalesce(F.col("quality_offset").cast("int"), F.lit(33))
    kept = reads.withColumn("kept_", trimmed_length(F.col("qual"), off, q))
    return kept.select("path", "read_id", F.col("kept_").alias("length"), (F.length("seq") - F.col("kept_")).cast("int").alias("clip_len"), *carry)


def both_strands(reads: DataFrame) -> DataFrame:
    """Each read as sequenced (is_rev false) and reverse-complemented with reversed
    qualities (is_rev true)."""
    fwd = reads.select("path", "read_id", F.lit(False).alias("is_rev"), "seq", "qual")
    rev = reads.select("path", "read_id", F.lit(True).alias("is_rev"), reverse_complement("seq").alias("seq"),
                       F.reverse("qual").alias("qual"))
    return fwd.unionByName(rev)


def pair_mate_files(reads: DataFrame, latest: DataFrame, fail_on_clash: bool = False) -> DataFrame:
    """Full outer join of two mate files by record ordinal with a status per read_id:
    paired, name_clash or orphan."""
    pairs = mate_file_pairs(latest)
    r1 = reads.join(pairs.select(F.col("r1_path").alias("path"), "r2_path"), "path").select(
        F.col("path").alias("r1_path"), "r2_path", "read_id", F.col("name").alias("name1"))
    r2 = reads.join(pairs.select(F.col("r2_path").alias("path"), "r1_path"), "path").select(
        "r1_path", F.col("path").alias("r2_path"), "read_id", F.col("name").alias("name2"))
    j = r1.join(r2, ["r1_path", "r2_path", "read_id"], "full_outer")
    status = (F.when(F.col("name1").isNull() | F.col("name2").isNull(), F.lit("orphan"))
              .when(strip_mate_suffix("name1", True) == strip_mate_suffix("name2", True), F.lit("paired"))
              .otherwise(F.lit("name_clash")))
    out = j.select("r1_path", "r2_path", "read_id", "name1", "name2", status.alias("status"))
    if fail_on_clash:
        clashes = out.where(F.col("status") == "name_clash").limit(1).count()
        if clashes:
            raise ValueError("mate files disagree on read names")
    return out


def split_interleaved(reads: DataFrame) -> DataFrame:
    """Pair neighbouring records with equal names (after removing /1 or /2) left to
    right.  Neighbours are found by a dense record order computed in two levels and
    equi-joins on order +- 1, so a single huge file still spreads over many tasks."""
    r = reads.select("path", "read_id", strip_mate_suffix("name", True).alias("nm"))
    r = prefix_sum(r, ["path"], "read_id", F.lit(1), "ord")
    prev = r.select("path", (F.col("ord") + 1).alias("ord"), F.col("nm").alias("prev_nm"), F.col("read_id").alias("prev_id"))
    nxt = r.select("path", (F.col("ord") - 1).alias("ord"), F.col("nm").alias("next_nm"))
    r = r.join(prev, ["path", "ord"], "left").join(nxt, ["path", "ord"], "left")
    new_run = F.col("prev_nm").isNull() | (F.col("prev_nm") != F.col("nm"))
    r = last_marker(r, ["path"], "ord", F.when(new_run, F.col("ord")), "run_start")
    pos = F.col("ord") - F.col("run_start")
    mate = (F.when((pos % 2 == 1), F.lit(2))
            .when(F.col("next_nm").isNotNull() & (F.col("next_nm") == F.col("nm")), F.lit(1))
            .otherwise(F.lit(0)))
    return r.select("path", "read_id",
                    F.when(pos % 2 == 1, F.col("prev_id")).otherwise(F.col("read_id")).alias("pair_id"),
                    mate.cast("int").alias("mate"))


def arrange(df: DataFrame, order: str, sort: bool, partitions: int) -> DataFrame:
    """The four arrangements: unchanged, sorted by ``order`` (a number, never text),
    spread over ``partitions``, or both (range partitioning keeps the global order)."""
    if sort and partitions > 0:
        return df.repartitionByRange(partitions, order).sortWithinPartitions(order)
    if sort:
        return df.orderBy(order)
    if partitions > 0:
        return df.repartition(partitions)
    return df


def quality_profile(reads: DataFrame) -> DataFrame:
    """Base qualities and base composition per file and sequencing cycle.  Bases are counted
    where they are read, so the shuffle carries one row per task, file and cycle."""
    letters = F.arrays_zip(F.split("seq", "").alias("base"), F.split("qual", "").alias("code"))
    bases = reads.where("seq != ''").select("path", F.coalesce("quality_offset", F.lit(33)).alias("offset"), F.posexplode(letters).alias("i", "c"))
    bases = bases.select("path", (F.col("i") + 1).alias("cycle"), F.upper("c.base").alias("base"), (F.ascii("c.code") - F.col("offset")).alias("q"))
    n = lambda test: F.count(F.when(test, 1))
    return bases.groupBy("path", "cycle").agg(
        F.count("*").alias("n_reads"), F.avg("q").alias("mean_quality"), n(F.col("q") >= 30).alias("n_q30"),
        *[n(F.col("base") == b).alias(f"n_{b.lower()}") for b in "ACGT"], n(~F.col("base").isin(*"ACGT")).alias("n_other"))
