"""Jobs over alignment records (typed SAM rows from ``sources.sam.parse_sam``)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import cigar as C
from ..functions.dna import reverse_complement
from ..sources.sam import tag_int, tag_value

SECONDARY, SUPPLEMENTARY, UNMAPPED, MATE_UNMAPPED = 256, 2048, 4, 8
REVERSE, MATE_REVERSE, PAIRED, PROPER, FIRST, SECOND = 16, 32, 1, 2, 64, 128
QC_FAIL, DUPLICATE = 512, 1024


def bit(flag, b: int) -> Column:
    c = F.col(flag) if isinstance(flag, str) else flag
    return (c.bitwiseAND(F.lit(b)) != 0)


def is_primary(flag="flag") -> Column:
    return ~bit(flag, SECONDARY) & ~bit(flag, SUPPLEMENTARY)


def rnd(x: Column) -> Column:
    """int(x + 0.499), truncating towards zero."""
    return F.when(x + 0.499 >= 0, F.floor(x + 0.499)).otherwise(F.ceil(x + 0.499)).cast("long")


def span_metrics(records: DataFrame) -> DataFrame:
    """From CIGAR and NM: ref_end, ref_len, read_len, clip_left, clip_right and the
    simple score M - 5*mismatches - 6*gaps - gap bases."""
    ops = C.cigar_ops("cigar")
    r = records.where(~bit("flag", UNMAPPED) & (F.col("cigar") != "*")).withColumn("ops", ops)
    ref_len = C.sum_ops(F.col("ops"), "MDN")
    read_len = C.sum_ops(F.col("ops"), "MISH")
    gaps = C.count_ops(F.col("ops"), "ID")
    gap_bases = C.sum_ops(F.col("ops"), "ID")
    nm = F.coalesce(tag_int("NM"), F.lit(0))
    m = C.sum_ops(F.col("ops"), "M")
    score = m - 5 * (nm - gap_bases) - 6 * gaps - gap_bases
    return r.select("path", "line_no", (F.col("pos") - 1 + ref_len).cast("int").alias("ref_end"),
                    ref_len.cast("int").alias("ref_len"), read_len.cast("int").alias("read_len"),
                    C.clip_left(F.col("ops")).cast("int").alias("clip_left"),
                    C.clip_right(F.col("ops")).cast("int").alias("clip_right"), score.cast("int").alias("score"))


def flag_summary(records: DataFrame) -> DataFrame:
    """Record counts per read group by kind."""
    prim = is_primary()
    mapped = ~bit("flag", UNMAPPED)

    def n(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    return records.withColumn("read_group", tag_value("RG")).groupBy("read_group").agg(
        F.count(F.lit(1)).alias("records"), n(prim).alias("primary"), n(bit("flag", SECONDARY)).alias("secondary"),
        n(bit("flag", SUPPLEMENTARY)).alias("supplementary"), n(prim & mapped).alias("mapped_primary"),
        n(prim & mapped & bit("flag", PAIRED) & bit("flag", PROPER)).alias("proper_pairs"),
        n(prim & mapped & bit("flag", PAIRED) & bit("flag", MATE_UNMAPPED)).alias("mate_unmapped"),
        n(prim & mapped & (F.col("mapq") == 0)).alias("mapq0"))


def contig_ranks(headers_typed: DataFrame) -> DataFrame:
    """path, rname, rank: order of @SQ lines in each file's first header block."""
    from pyspark.sql import Window
    sq = headers_typed.where((F.col("type") == "SQ") & (F.col("block") == 1)) \
        .select("path", F.col("tags")["SN"].alias("rname"), "line_no")
    return sq.groupBy("path", "rname").agg(F.min("line_no").alias("line_no")) \
        .withColumn("rank", F.row_number().over(Window.partitionBy("path").orderBy("line_no"))).drop("line_no")


def coordinate_sort(records: DataFrame, ranks: DataFrame) -> DataFrame:
    """Records ordered by contig rank, pos, qname, flag with unmapped (rname '*') last;
    ``ordinal`` is the 0-based position within each file."""
    return with_ordinal(records, ranks).select("path", "ordinal", "qname", "flag", "rname", "pos")


def with_ordinal(records: DataFrame, ranks: DataFrame) -> DataFrame:
    """All columns of ``records`` and their ``ordinal`` (:func:`coordinate_sort`).  A range-partitioned
    global sort; the ordinal comes from per-partition counts, not a single-task window."""
    from ..functions.ordered import prefix_sum
    r = records.join(ranks, ["path", "rname"], "left")
    key = F.when(F.col("rname") == "*", F.lit(1 << 30)).otherwise(F.coalesce("rank", F.lit((1 << 30) - 1)))
    r = r.withColumn("k_rank", key)
    keys = ["path", "k_rank", "pos", "qname", "flag", "line_no"]
    # Range partitioning sorts globally; ids taken after the in-partition sort increase
    # in that order, and the per-file ordinal is a two-level running count over them
    # (one block per partition, so no window ever spans a whole file).
    seq = r.repartitionByRange(*keys).sortWithinPartitions(*keys) \
        .withColumn("seq_no", F.monotonically_increasing_id())
    seq = prefix_sum(seq, ["path"], "seq_no", F.lit(1), "ordinal", block=1 << 33)
    return seq.drop("rank", "k_rank", "seq_no")


def split_xa(records: DataFrame) -> DataFrame:
    """Every record (alt_index 0) plus one secondary row per XA entry."""
    base = records.select("path", "line_no", F.lit(0).alias("alt_index"), "qname", "flag", "rname", "pos", "mapq",
                          "cigar", "seq", tag_int("NM").alias("nm"))
    xa = records.where(F.col("tags")["XA"].isNotNull()).select(
        "path", "line_no", "qname", "flag", "seq",
        F.posexplode(F.regexp_extract_all(tag_value("XA"), F.lit("([^;]+);"), 1)).alias("i", "e"))
    parts = F.split("e", ",")
    strand_rev = F.substring(F.get(parts, 1), 1, 1) == "-"
    own_rev = bit("flag", REVERSE)
    new_flag = F.lit(SECONDARY) + F.col("flag").bitwiseAND(F.lit(0x6E9)) + F.when(strand_rev, REVERSE).otherwise(0)
    flip = strand_rev != own_rev
    alt = xa.select(
        "path", "line_no", (F.col("i") + 1).alias("alt_index"), "qname", new_flag.cast("int").alias("flag"),
        F.get(parts, 0).alias("rname"), F.abs(F.substring(F.get(parts, 1), 2, 20).try_cast("int")).alias("pos"),
        F.lit(0).alias("mapq"), F.get(parts, 2).alias("cigar"),
        F.when(flip & (F.col("seq") != "*"), reverse_complement("seq")).otherwise(F.col("seq")).alias("seq"),
        F.get(parts, 3).try_cast("int").alias("nm"))
    return base.unionByName(alt)


def alignments_to_reads(records: DataFrame, which: int) -> DataFrame:
    """Reads recovered from SAM records for remapping (mate 1, mate 2 or unpaired)."""
    keep = is_primary() & (F.col("seq") != "*")
    if which == 1:
        keep = keep & bit("flag", FIRST)
    elif which == 2:
        keep = keep & bit("flag", SECOND)
    elif which == 0:
        keep = keep & ~bit("flag", PAIRED)
    else:
        raise ValueError("which must be 0, 1 or 2")
    rev = bit("flag", REVERSE)
    seq = F.when(rev, F.reverse(F.translate("seq", "ACGTacgt", "TGCAtgca"))).otherwise(F.col("seq"))
    qual = F.when(F.col("qual") == "*", F.lit(None)).otherwise(
        F.regexp_replace(F.when(rev, F.reverse("qual")).otherwise(F.col("qual")), "[^\\x00-\\x7e]", "~"))
    return records.where(keep).select("path", "qname", F.lit(which).alias("mate"), seq.alias("seq"), qual.alias("qual"),
                                      tag_value("RG").alias("read_group"))


def five_prime(pos: Column, ref_len: Column, rev: Column) -> Column:
    """0-based forward-strand coordinate of a hit's 5' end."""
    return F.when(rev, pos - 1 + ref_len - 1).otherwise(pos - 1)


def mate_fields(records: DataFrame) -> DataFrame:
    """Recompute RNEXT, PNEXT, TLEN and mate bits of primary paired rows; an unmapped mate takes
    its mapped partner's position and strand.  One self equi-join on (path, qname)."""
    p = records.where(bit("flag", PAIRED) & is_primary()).select(
        "path", "qname", F.when(bit("flag", FIRST), 1).when(bit("flag", SECOND), 2).otherwise(0).alias("mate"),
        "flag", "rname", "pos", C.ref_length(C.cigar_ops("cigar")).alias("rlen"))
    p = p.where(F.col("mate") > 0).dropDuplicates(["path", "qname", "mate"])
    o = p.select("path", "qname", F.lit(3) - F.col("mate"), "flag", "rname", "pos", "rlen") \
        .toDF("path", "qname", "mate", "o_flag", "o_rname", "o_pos", "o_rlen")
    j = p.join(o, ["path", "qname", "mate"], "left")
    unm, o_unm = bit("flag", UNMAPPED), bit("o_flag", UNMAPPED)
    has = F.col("o_flag").isNotNull()
    rname = F.when(has & unm & ~o_unm, F.col("o_rname")).otherwise(F.col("rname"))
    pos = F.when(has & unm & ~o_unm, F.col("o_pos")).otherwise(F.col("pos"))
    o_rname = F.when(o_unm & ~unm, F.col("rname")).otherwise(F.col("o_rname"))
    o_pos = F.when(o_unm & ~unm, F.col("pos")).otherwise(F.col("o_pos"))
    rnext = F.when(unm & o_unm, F.lit("*")).when(rname == o_rname, F.lit("=")).otherwise(o_rname)
    d = five_prime(F.col("o_pos"), F.col("o_rlen"), bit("o_flag", REVERSE)) - five_prime(F.col("pos"), F.col("rlen"), bit("flag", REVERSE))
    tlen = F.when(unm | o_unm | (F.col("rname") != F.col("o_rname")), F.lit(0)).otherwise(d + F.signum(d).cast("int"))
    rev = F.when(unm & ~o_unm, bit("o_flag", REVERSE)).otherwise(bit("flag", REVERSE))
    o_rev = F.when(o_unm & ~unm, bit("flag", REVERSE)).otherwise(bit("o_flag", REVERSE))
    flag = (F.col("flag").bitwiseAND(F.lit(~(REVERSE | MATE_REVERSE | MATE_UNMAPPED) & 0xFFFF))
            + F.when(rev, REVERSE).otherwise(0) + F.when(o_rev, MATE_REVERSE).otherwise(0)
            + F.when(o_unm, MATE_UNMAPPED).otherwise(0))
    return j.where(has).select("path", "qname", F.col("mate").cast("int"), rname.alias("rname"), pos.cast("int").alias("pos"),
                               flag.cast("int").alias("flag"), rnext.alias("rnext"),
                               F.when(unm & o_unm, F.lit(0)).otherwise(o_pos).cast("int").alias("pnext"), tlen.cast("int").alias("tlen"))


ORIENTATIONS = ["FF", "FR", "RF", "RR"]


def orientation(f1: Column, r1: Column, f2: Column, r2: Column) -> Column:
    """FF/FR/RF/RR of a pair from both 5' ends (forward coordinates) and strands."""
    down = f2 > f1
    return (F.when(~r1 & ~r2, F.when(down, "FF").otherwise("RR"))
            .when(r1 & r2, F.when(~down & (f2 != f1), "FF").otherwise("RR"))
            .when(~r1 & r2, F.when(down, "FR").otherwise("RF"))
            .otherwise(F.when(f2 < f1, "FR").otherwise("RF")))


def insert_distances(records: DataFrame) -> DataFrame:
    """group (read group), orientation, d for primary pairs mapped on one contig."""
    ok = is_primary() & bit("flag", PAIRED) & ~bit("flag", UNMAPPED) & ~bit("flag", MATE_UNMAPPED)
    p = records.where(ok).select("path", "qname", "flag", "rname", "pos", tag_value("RG").alias("read_group"),
                                 C.ref_length(C.cigar_ops("cigar")).alias("rlen"))
    m1 = p.where(bit("flag", FIRST))
    m2 = p.where(bit("flag", SECOND)).select("path", "qname", F.col("flag").alias("flag2"), F.col("rname").alias("rname2"),
                                             F.col("pos").alias("pos2"), F.col("rlen").alias("rlen2"))
    j = m1.join(m2, ["path", "qname"]).where(F.col("rname") == F.col("rname2"))
    r1, r2 = bit("flag", REVERSE), bit("flag2", REVERSE)
    f1 = five_prime(F.col("pos"), F.col("rlen"), r1)
    f2 = five_prime(F.col("pos2"), F.col("rlen2"), r2)
    return j.select("read_group", orientation(f1, r1, f2, r2).alias("orientation"), F.abs(f2 - f1).alias("d")) \
        .where((F.col("d") >= 1) & (F.col("d") <= 10000))


def insert_size_model(dist: DataFrame, group: str = "read_group") -> DataFrame:
    """Quartiles, trimmed mean and deviation, proper-pair bounds and failure flag per
    group and orientation.  Works on the histogram of distances (at most 10,000 rows per
    group), so the per-group windows stay small however many pairs there are."""
    from pyspark.sql import Window
    h = dist.groupBy(group, "orientation", "d").agg(F.count(F.lit(1)).alias("c"))
    g = Window.partitionBy(group, "orientation")
    h = h.withColumn("n", F.sum("c").over(g)).withColumn(
        "cum", F.sum("c").over(g.orderBy("d").rowsBetween(Window.unboundedPreceding, 0)))

    def quant(p):
        idx = F.least(rnd(F.col("n") * p), F.col("n") - 1)
        return F.min(F.when(F.col("cum") > idx, F.col("d")))

    q = h.groupBy(group, "orientation").agg(F.first("n").alias("n"), quant(0.25).alias("p25"), quant(0.5).alias("p50"),
                                            quant(0.75).alias("p75"))
    iqr = F.col("p75") - F.col("p25")
    h2 = h.join(q.select(group, "orientation", "p25", "p75"), [group, "orientation"])
    inside = (F.col("d") >= F.col("p25") - 2 * (F.col("p75") - F.col("p25"))) & (F.col("d") <= F.col("p75") + 2 * (F.col("p75") - F.col("p25")))
    mom = h2.where(inside).groupBy(group, "orientation").agg(
        (F.sum(F.col("c") * F.col("d")) / F.sum("c")).alias("mean"),
        F.sum("c").alias("x"), F.sum(F.col("c") * F.col("d") * F.col("d")).alias("s2"))
    r = q.join(mom, [group, "orientation"], "left")
    std = F.sqrt(F.greatest(F.col("s2") / F.col("x") - F.col("mean") * F.col("mean"), F.lit(0.0)))
    r = r.withColumn("std", std)
    low = F.greatest(F.lit(1), rnd(F.least(F.col("p25") - 3 * iqr, F.col("mean") - 4 * F.col("std"))))
    high = rnd(F.greatest(F.col("p75") + 3 * iqr, F.col("mean") + 4 * F.col("std")))
    top = F.max("n").over(Window.partitionBy(group))
    r = r.withColumn("failed", (F.col("n") < 10) | (F.col("n") < top * 0.05))
    return r.select(group, "orientation", F.col("n").cast("long"), F.col("p25").cast("int"), F.col("p50").cast("int"),
                    F.col("p75").cast("int"), F.round("mean", 6).alias("mean"), F.round("std", 6).alias("std"),
                    low.cast("int").alias("low"), high.cast("int").alias("high"), "failed")


def nm_md(read: Column, ref: Column, ops: Column) -> Column:
    """struct(nm, md) from walking the CIGAR over read and genome bases (upper-cased;
    N on either side is a mismatch)."""
    expanded = F.split(F.array_join(F.transform(ops, lambda o: F.repeat(o["op"], o["len"])), ""), "")
    expanded = F.filter(expanded, lambda x: x != "")
    rd, rf = F.upper(read), F.upper(ref)
    init = F.struct(F.lit(0).alias("qi"), F.lit(0).alias("ri"), F.lit(0).alias("run"), F.lit("").alias("md"),
                    F.lit(0).alias("nm"), F.lit(False).alias("dl"))

    def step(a, op):
        qb = F.substring(rd, a["qi"] + 1, 1)
        rb = F.substring(rf, a["ri"] + 1, 1)
        same = (qb == rb) & (qb != "N") & (rb != "N")
        is_m = op.isin("M", "=", "X")
        return F.when(is_m & same, F.struct((a["qi"] + 1).alias("qi"), (a["ri"] + 1).alias("ri"), (a["run"] + 1).alias("run"),
                                            a["md"].alias("md"), a["nm"].alias("nm"), F.lit(False).alias("dl"))) \
            .when(is_m, F.struct((a["qi"] + 1).alias("qi"), (a["ri"] + 1).alias("ri"), F.lit(0).alias("run"),
                                 F.concat(a["md"], a["run"].cast("string"), rb).alias("md"), (a["nm"] + 1).alias("nm"),
                                 F.lit(False).alias("dl"))) \
            .when(op == "I", F.struct((a["qi"] + 1).alias("qi"), a["ri"].alias("ri"), a["run"].alias("run"), a["md"].alias("md"),
                                      (a["nm"] + 1).alias("nm"), a["dl"].alias("dl"))) \
            .when(op == "D", F.struct(a["qi"].alias("qi"), (a["ri"] + 1).alias("ri"), F.lit(0).alias("run"),
                                      F.concat(a["md"], F.when(a["dl"], F.lit("")).otherwise(F.concat(a["run"].cast("string"), F.lit("^"))), rb).alias("md"),
                                      (a["nm"] + 1).alias("nm"), F.lit(True).alias("dl"))) \
            .when(op == "S", F.struct((a["qi"] + 1).alias("qi"), a["ri"].alias("ri"), a["run"].alias("run"), a["md"].alias("md"),
                                      a["nm"].alias("nm"), a["dl"].alias("dl"))) \
            .when(op == "N", F.struct(a["qi"].alias("qi"), (a["ri"] + 1).alias("ri"), a["run"].alias("run"), a["md"].alias("md"),
                                      a["nm"].alias("nm"), F.lit(False).alias("dl"))) \
            .otherwise(a)

    out = F.aggregate(expanded, init, step)
    return F.struct(out["nm"].alias("nm"), F.concat(out["md"], out["run"].cast("string")).alias("md"))
