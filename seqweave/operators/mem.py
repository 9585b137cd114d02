"""MEM alignment after chaining: extension, deduplication, primary marking, mapping
quality, record selection and SAM formatting.

All steps are keyed by read.  Candidates whose seeds lie on one diagonal and disagree
with the genome in at most one base are scored with column expressions (no gap can beat
them); only the rest go through the banded aligner in Arrow batches.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from ..functions.banded import align_batch
from ..functions.dna import reverse_complement
from . import genome as G
from .alignments import nm_md, rnd
from ..functions import cigar as C
from .seeds import READ_KEY


@dataclass(frozen=True)
class MemOptions:
    """Scoring and reporting options of the MEM aligner (its default settings)."""
    match: int = 1
    mismatch: int = 4
    gap_open: int = 6
    gap_ext: int = 1
    clip: int = 5
    unpaired: int = 17
    band: int = 100
    min_seed_len: int = 19
    min_score: int = 30
    mask_level: float = 0.5
    xa_ratio: float = 0.8
    max_xa: int | None = None
    max_xa_alt: int | None = None
    drop_ratio: float = 0.5
    drop: int = 100
    min_chain_weight: int = 0
    fuse_ratio: float = 0.9


LONG_READ = MemOptions(match=1, mismatch=1, gap_open=1, gap_ext=1, clip=0, min_seed_len=17, min_chain_weight=40)

REGION_SCHEMA = "q_beg int, q_end int, r_beg int, r_end int, score int, cigar string, nm int, md string, runner_up int"


def _extend_udf(o: MemOptions):
    @pandas_udf(REGION_SCHEMA)
    def extend(q: pd.Series, r: pd.Series, dlo: pd.Series, dhi: pd.Series) -> pd.DataFrame:
        res = align_batch(list(q), [x or "" for x in r], [int(x) for x in dlo], [int(x) for x in dhi],
                          o.match, o.mismatch, o.gap_open, o.gap_ext, o.clip, o.clip, o.drop)
        cols = ["q_beg", "q_end", "r_beg", "r_end", "score", "cigar", "nm", "md", "runner_up"]
        rows = [tuple(x[c] for c in cols) if x else (None,) * len(cols) for x in res]
        return pd.DataFrame(rows, columns=cols)
    return extend.asNondeterministic()  # else a filter on its result would run it a second time


def extend_chains(chains: DataFrame, reads: DataFrame, tiles: DataFrame, contig_len: DataFrame,
                  o: MemOptions = MemOptions(), key: list[str] = READ_KEY) -> DataFrame:
    """Aligned region per chain: key, chain_id, contig, corder, is_rev, rlen, frac_rep,
    qb, qe (read as sequenced), rb, re (forward genome), score, cigar (with soft clips,
    genome orientation), ungapped (scored without the aligner)."""
    ch = chains.join(reads.select(*key, "seq"), key)
    ch = ch.withColumn("sseq", F.when(F.col("is_rev"), reverse_complement("seq")).otherwise(F.col("seq")))
    diag = F.transform("seeds", lambda s: s["rb"] - F.when(F.col("is_rev"), F.col("rlen") - s["qb"] - s["len"]).otherwise(s["qb"]))
    ch = ch.withColumn("dmin", F.array_min(diag)).withColumn("dmax", F.array_max(diag))
    ch = ch.join(contig_len, "contig")
    ch = ch.withColumn("wlo", F.greatest(F.col("dmin") - o.band, F.lit(0))) \
        .withColumn("whi", F.least(F.col("dmax") + F.col("rlen") + o.band, F.col("clen")))
    rid = [*key, "chain_id"]
    win = G.windows(ch.select(*rid, "contig", F.col("wlo").alias("ref_start"), F.col("whi").alias("ref_end")), tiles, rid)
    ch = ch.join(win, rid)
    # Ungapped candidates: one diagonal, read inside the contig, at most one base differing.
    off = F.col("dmin") - F.col("wlo")
    straight = F.substring("ref_seq", (off + 1).cast("int"), F.col("rlen").cast("int"))
    diffs = F.zip_with(F.split("sseq", ""), F.split(straight, ""),
                       lambda a, b: F.when((a == b) & (a != "N"), 0).when((a == "N") | (b == "N"), 1).otherwise(2))
    ch = ch.withColumn("diffs", F.when((F.col("dmin") == F.col("dmax")) & (F.col("dmin") >= 0) &
                                       (F.col("dmin") + F.col("rlen") <= F.col("clen")), diffs))
    # Both branches below read the candidates; materialise them once.
    from ..session import cut_lineage
    ch = cut_lineage(ch)
    n_bad = F.size(F.filter("diffs", lambda x: x > 0))
    fast = F.col("diffs").isNotNull() & (n_bad <= 1)
    # MD of an ungapped hit: runs of matches separated by the genome base at each mismatch.
    pairs = F.arrays_zip(F.col("diffs").alias("d"), F.split(straight, "").alias("g"))
    md_fold = F.aggregate(pairs, F.struct(F.lit(0).alias("run"), F.lit("").alias("md")),
                          lambda acc, x: F.when(x["d"] == 0, F.struct((acc["run"] + 1).alias("run"), acc["md"].alias("md")))
                          .otherwise(F.struct(F.lit(0).alias("run"), F.concat(acc["md"], acc["run"].cast("string"), x["g"]).alias("md"))))
    fa = ch.where(fast).select(
        *rid, "contig", "corder", "is_rev", "rlen", "frac_rep", "wlo",
        F.lit(0).alias("q_beg"), F.col("rlen").alias("q_end"), off.alias("r_beg"), (off + F.col("rlen")).alias("r_end"),
        F.aggregate("diffs", F.lit(0), lambda acc, x: acc + F.when(x == 0, o.match).when(x == 1, -1).otherwise(-o.mismatch)).alias("score"),
        F.concat(F.col("rlen").cast("string"), F.lit("M")).alias("core"), n_bad.alias("nm"),
        F.concat(md_fold["md"], md_fold["run"].cast("string")).alias("md"), F.lit(True).alias("ungapped"))
    slow = ch.where(~fast)
    # On a single diagonal, a gap of length g costs open + g*extend and can only pay off
    # if the mismatches it removes are worth more, so the band shrinks to that bound.
    gain = F.aggregate(F.coalesce(F.col("diffs"), F.array().cast("array<int>")), F.lit(0),
                       lambda acc, x: acc + F.when(x == 2, o.match + o.mismatch).when(x == 1, o.match + 1).otherwise(0))
    bw = F.when(F.col("diffs").isNotNull(),
                F.least(F.lit(o.band), F.greatest(gain - o.gap_open - o.gap_ext, F.lit(0)) + 1)).otherwise(F.lit(o.band))
    dlo = F.col("dmin") - bw - F.col("wlo")
    dhi = F.col("dmax") + bw - F.col("wlo")
    from ..session import spread
    slow = spread(slow, *rid, factor=2)
    sl = slow.withColumn("al", _extend_udf(o)(F.col("sseq"), F.col("ref_seq"), dlo, dhi)).where(F.col("al.score").isNotNull())
    sl = sl.select(*rid, "contig", "corder", "is_rev", "rlen", "frac_rep", "wlo", "al.q_beg", "al.q_end", "al.r_beg",
                   "al.r_end", "al.score", F.col("al.cigar").alias("core"), "al.nm", "al.md", F.lit(False).alias("ungapped"))
    reg = fa.unionByName(sl)
    qb = F.when(F.col("is_rev"), F.col("rlen") - F.col("q_end")).otherwise(F.col("q_beg"))
    qe = F.when(F.col("is_rev"), F.col("rlen") - F.col("q_beg")).otherwise(F.col("q_end"))
    clip_l = F.when(F.col("q_beg") > 0, F.concat(F.col("q_beg").cast("string"), F.lit("S"))).otherwise(F.lit(""))
    clip_r = F.when(F.col("q_end") < F.col("rlen"), F.concat((F.col("rlen") - F.col("q_end")).cast("string"), F.lit("S"))).otherwise(F.lit(""))
    return reg.select(*rid, "contig", "corder", "is_rev", "rlen", "frac_rep", qb.cast("int").alias("qb"), qe.cast("int").alias("qe"),
                      (F.col("wlo") + F.col("r_beg")).cast("int").alias("rb"), (F.col("wlo") + F.col("r_end")).cast("int").alias("re"),
                      F.col("score").cast("int").alias("score"), F.concat(clip_l, "core", clip_r).alias("cigar"),
                      F.col("nm").cast("int").alias("nm"), "md", "ungapped")


STRETCH = 256


def dedup_regions(regions: DataFrame, key: list[str] = READ_KEY) -> DataFrame:
    """Drop a region when another region of the same read, contig and strand overlaps it
    by more than 95% on both read and genome and scores better (ties: lower chain_id
    wins).

    The shorter of two such regions has its middle inside the longer one, so a region meets only
    those whose middle lies in a stretch of the genome that it covers, not all of its read."""
    mine = ["chain_id", "qb", "qe", "rb", "re", "score"]
    stretch = lambda at: F.floor(at / STRETCH)
    long = regions.select(*key, "contig", "is_rev", *mine, F.explode(F.sequence(stretch(F.col("rb")), stretch(F.col("re")))).alias("stretch"))
    short = regions.select(*key, "contig", "is_rev", *[F.col(c).alias("b_" + c) for c in mine], stretch((F.col("rb") + F.col("re")) / 2).alias("stretch"))
    j = long.join(short, [*key, "contig", "is_rev", "stretch"]).where("chain_id != b_chain_id")
    qo = F.least("qe", "b_qe") - F.greatest("qb", "b_qb")
    ro = F.least("re", "b_re") - F.greatest("rb", "b_rb")
    ql = F.least(F.col("qe") - F.col("qb"), F.col("b_qe") - F.col("b_qb"))
    rl = F.least(F.col("re") - F.col("rb"), F.col("b_re") - F.col("b_rb"))
    first = (F.col("score") > F.col("b_score")) | ((F.col("score") == F.col("b_score")) & (F.col("chain_id") < F.col("b_chain_id")))
    losers = j.where((qo > 0.95 * ql) & (ro > 0.95 * rl)).select(*key, F.when(first, F.col("b_chain_id")).otherwise(F.col("chain_id")).alias("chain_id"))
    return regions.join(losers.distinct(), [*key, "chain_id"], "left_anti")


def fuse_regions(regions: DataFrame, reads: DataFrame, tiles: DataFrame, contig_len: DataFrame, o: MemOptions = MemOptions(),
                 key: list[str] = READ_KEY) -> DataFrame:
    """Fuse neighbouring regions of a read that one long gap keeps apart.

    Two regions are candidates when the second follows the first on read and genome, with
    diagonals at most four bands apart.  They are aligned again as one, in a band that holds both,
    and replaced by the result when it covers both and scores at least ``fuse_ratio`` of their scores
    together, raised to the longer span that it covers.  This is repeated until nothing fuses."""
    from ..session import cut_lineage
    regions = cut_lineage(regions)
    while True:
        begin = F.when(F.col("is_rev"), F.col("rlen") - F.col("qe")).otherwise(F.col("qb"))  # on the strand aligned
        r = regions.withColumn("sb", begin).withColumn("se", F.col("sb") + F.col("qe") - F.col("qb"))
        w = Window.partitionBy(*key, "contig", "is_rev").orderBy("rb", "re", "chain_id")
        names = ["chain_id", "sb", "se", "rb", "re", "score"]
        r = r.withColumn("next", F.lead(F.struct(*names)).over(w))
        shift = (F.col("next.rb") - F.col("next.sb")) - (F.col("re") - F.col("se"))
        near = ((F.col("next.sb") > F.col("sb")) & (F.col("next.se") > F.col("se")) & (F.col("next.rb") > F.col("rb")) & (F.col("next.re") > F.col("re")) &
                (F.abs(shift) <= 4 * o.band) & (F.col("next.sb") - F.col("se") < o.band) & (F.col("next.rb") - F.col("re") < 4 * o.band))
        r = r.withColumn("near", F.coalesce(near, F.lit(False))).withColumn("before", F.coalesce(F.lag("near").over(w), F.lit(False)))
        pairs = cut_lineage(r.where("near and not before"))  # of several in a row, every first one
        if pairs.isEmpty():
            return regions
        seed = lambda s, rb: F.struct(F.when(F.col("is_rev"), F.col("rlen") - s - 1).otherwise(s).cast("int").alias("qb"), rb.cast("int").alias("rb"), F.lit(1).alias("len"))
        ends = F.array(seed(F.col("sb"), F.col("rb")), seed(F.col("se") - 1, F.col("re") - 1), seed(F.col("next.sb"), F.col("next.rb")), seed(F.col("next.se") - 1, F.col("next.re") - 1))
        whole = extend_chains(pairs.select(*key, "chain_id", "contig", "corder", "is_rev", "rlen", "frac_rep", ends.alias("seeds")), reads, tiles, contig_len, o, key)
        parts = pairs.select(*key, "chain_id", F.col("next.chain_id").alias("second"), F.least("rb", "next.rb").alias("low"), F.greatest("re", "next.re").alias("high"),
                             (F.col("score") + F.col("next.score")).alias("parts"),
                             F.greatest((F.col("next.se") - F.col("sb")) / (F.col("se") - F.col("sb") + F.col("next.se") - F.col("next.sb")),
                                        (F.col("next.re") - F.col("rb")) / (F.col("re") - F.col("rb") + F.col("next.re") - F.col("next.rb"))).alias("stretch"))
        slack = o.band // 4
        fused = cut_lineage(whole.join(parts, [*key, "chain_id"]).where(
            (F.col("score") >= o.fuse_ratio * F.col("parts") * F.col("stretch")) & (F.col("rb") <= F.col("low") + slack) & (F.col("re") >= F.col("high") - slack)))
        if fused.isEmpty():
            return regions
        gone = fused.select(*key, "chain_id").union(fused.select(*key, "second"))
        regions = cut_lineage(regions.join(gone, [*key, "chain_id"], "left_anti").unionByName(fused.select(regions.columns)))


def _claims(qb, qe, score, mask_level: float, tie: int):
    """Owner, best claimed score and close claims of regions given best first.

    The best region that nobody owns becomes a primary and claims every later free region
    that shares ``mask_level`` of the shorter read span with it, until none is free."""
    n = len(score)
    owner, sub, close = np.full(n, -1), np.zeros(n, int), np.zeros(n, int)
    free = np.ones(n, bool)
    while free.any():
        i = int(free.argmax())
        free[i] = False
        shared = np.minimum(qe, qe[i]) - np.maximum(qb, qb[i])
        mine = free & (shared > 0) & (shared >= mask_level * np.minimum(qe - qb, qe[i] - qb[i]))
        if mine.any():
            owner[mine], free[mine] = i, False
            sub[i] = score[mine].max()
            close[i] = (score[i] - score[mine] <= tie).sum()
    return owner, sub, close


def _mark(regions: pd.DataFrame, mask_level: float, tie: int) -> pd.DataFrame:
    """Marks of one read's regions.  Regions off the ALT contigs come first and are marked among
    themselves; they note the ALT score that would have claimed them.  An ALT region then
    belongs to the first of their primaries that it overlaps, if any."""
    r = regions.sort_values(["score", "is_alt", "h"], ascending=[False, True, True], ignore_index=True)
    alt = r["is_alt"].to_numpy(bool)
    qb, qe, score, ids = (r[c].to_numpy() for c in ("qb", "qe", "score", "chain_id"))
    owner, sub, close = _claims(qb, qe, score, mask_level, tie)
    alt_sub = np.where((owner >= 0) & alt[owner] & ~alt, score[owner], 0)
    main = np.flatnonzero(~alt)
    if 0 < len(main) < len(r):
        own, sub[main], close[main] = _claims(qb[main], qe[main], score[main], mask_level, tie)
        owner[main] = np.where(own >= 0, main[own], -1)
        first = main[own < 0]
        for i in np.flatnonzero(alt):
            shared = np.minimum(qe[first], qe[i]) - np.maximum(qb[first], qb[i])
            over = (shared > 0) & (shared >= mask_level * np.minimum(qe[first] - qb[first], qe[i] - qb[i]))
            if over.any():
                owner[i] = first[over.argmax()]
    rank = np.empty(len(r), int)
    rank[np.argsort(alt, kind="stable")] = np.arange(len(r))
    return pd.DataFrame({"chain_id": ids, "sub": sub, "sub_n": close, "alt_sub": alt_sub,
                         "parent": np.where(owner >= 0, ids[owner], -1), "rank": rank})


def mark_primary(regions: DataFrame, o: MemOptions = MemOptions(), key: list[str] = READ_KEY) -> DataFrame:
    """Rank each read's regions (non-ALT first, then score and a hash of name and locus)
    and mark each as primary or as secondary to the first primary hit overlapping half
    of the shorter read span.  Adds rank, parent (-1 for primaries), sub (best child
    score), sub_n (children within the tie margin) and alt_sub (score of the ALT hit that
    beats a non-ALT one, else 0).  ALT hits never make a non-ALT hit secondary.  A read's
    only region needs no comparison."""
    tie = max(o.match + o.mismatch, o.gap_open + o.gap_ext)
    fields = ["chain_id", "sub", "sub_n", "alt_sub", "parent", "rank"]

    @pandas_udf("array<struct<chain_id:int,sub:int,sub_n:int,alt_sub:int,parent:int,rank:int>>")
    def mark(lists: pd.Series) -> pd.Series:
        return pd.Series([_mark(pd.DataFrame(list(x)), o.mask_level, tie).to_dict("records") for x in lists])

    h = F.xxhash64(*key, "contig", "rb", "is_rev")
    info = F.struct("chain_id", "score", "qb", "qe", "is_alt", h.alias("h"))
    from ..session import spread
    grouped = regions.groupBy(*key).agg(F.collect_list(info).alias("rs"))
    zero = F.lit(0)
    single = grouped.where(F.size("rs") == 1).select(
        *key, F.col("rs")[0]["chain_id"].alias("chain_id"), *[zero.alias(c) for c in fields[1:4]], F.lit(-1).alias("parent"), zero.alias("rank"))
    several = spread(grouped.where(F.size("rs") > 1), *key).select(*key, F.explode(mark("rs")).alias("m")).select(*key, "m.*")
    return regions.join(single.unionByName(several), [*key, "chain_id"])


def erfc(x: Column) -> Column:
    """Complementary error function (Chebyshev fit, fractional error < 1.2e-7)."""
    z = F.abs(x)
    t = 1.0 / (1.0 + 0.5 * z)
    coef = [-1.26551223, 1.00002368, 0.37409196, 0.09678418, -0.18628806, 0.27886807, -1.13520398,
            1.48851587, -0.82215223, 0.17087277]
    poly = F.lit(coef[-1])
    for c in reversed(coef[:-1]):
        poly = F.lit(c) + t * poly
    ans = t * F.exp(-z * z + poly)
    return F.when(x >= 0, ans).otherwise(2.0 - ans)


def mapping_quality(o: MemOptions = MemOptions()) -> Column:
    """MAPQ of a primary hit from score, sub, sub_n and frac_rep (0..60)."""
    a, b = o.match, o.mismatch
    sub = F.greatest(F.when(F.col("sub") > 0, F.col("sub")).otherwise(F.lit(o.min_seed_len * a)), F.lit(0))
    l = F.greatest(F.col("qe") - F.col("qb"), F.col("re") - F.col("rb")).cast("double")
    ident = 1.0 - (l * a - F.col("score")) / (a + b) / l
    t = F.when(l < 50, F.lit(1.0)).otherwise(3.0 / F.log(l)) * ident * ident
    q = rnd(6.02 * (F.col("score") - sub) / a * t * t) - rnd(4.343 * F.log(F.col("sub_n") + 1.0))
    q = F.least(F.greatest(q, F.lit(0)), F.lit(60))
    q = rnd(q * (1.0 - F.col("frac_rep")))
    return F.when(sub >= F.col("score"), F.lit(0)).otherwise(q).cast("int")


def select_records(marked: DataFrame, o: MemOptions = MemOptions(), key: list[str] = READ_KEY,
                   keep: Column | None = None) -> DataFrame:
    """Records to report: primaries scoring at least T, or any for which ``keep`` holds; the best
    is the primary record, later ones are supplementary with MAPQ capped by the first.  Adds
    mapq, kind ('primary' or 'supplementary') and the read's hit count."""
    enough = F.col("score") >= o.min_score
    r = marked.where((F.col("parent") == -1) & (enough if keep is None else enough | keep)).withColumn("mapq", mapping_quality(o))
    w = Window.partitionBy(*key).orderBy("rank")
    r = r.withColumn("nth", F.row_number().over(w)).withColumn("first_mapq", F.first("mapq").over(w))
    r = r.withColumn("kind", F.when(F.col("nth") == 1, "primary").otherwise("supplementary"))
    r = r.withColumn("mapq", F.when(F.col("nth") == 1, F.col("mapq")).otherwise(F.least("mapq", "first_mapq")))
    return r.drop("first_mapq")


def alternative_tags(marked: DataFrame, o: MemOptions = MemOptions(), key: list[str] = READ_KEY) -> DataFrame:
    """key, chain_id (a reported primary), xa: secondaries scoring at least xa_ratio of
    their parent, as ``contig,+pos,cigar,nm;`` entries.  With max_xa set (or max_xa_alt, when
    one of them is on an ALT contig), longer lists are left out."""
    par = marked.where(F.col("parent") == -1).select(*key, F.col("chain_id").alias("parent"), F.col("score").alias("p_score"))
    sec = marked.where(F.col("parent") >= 0).join(par, [*key, "parent"]).where(F.col("score") >= o.xa_ratio * F.col("p_score"))
    ent = F.concat(F.col("contig"), F.lit(","), F.when(F.col("is_rev"), "-").otherwise("+"), (F.col("rb") + 1).cast("string"),
                   F.lit(","), F.col("cigar"), F.lit(","), F.coalesce(F.col("nm"), F.lit(0)).cast("string"), F.lit(";"))
    g = sec.groupBy(*key, "parent").agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("rank", ent.alias("e")))),
                                                                   lambda x: x["e"]), "").alias("xa"),
                                         F.count(F.lit(1)).alias("n"), F.max(F.col("is_alt").cast("int")).alias("any_alt"))
    limit = F.when(F.col("any_alt") == 1, F.lit(o.max_xa_alt).cast("int")).otherwise(F.lit(o.max_xa).cast("int"))
    return g.where(limit.isNull() | (F.col("n") <= limit)).select(*key, F.col("parent").alias("chain_id"), "xa")


def with_nm_md(regions: DataFrame, reads: DataFrame, tiles: DataFrame, key: list[str] = READ_KEY) -> DataFrame:
    """Adds nm and md computed against the genome under each region."""
    rid = [*key, "chain_id"]
    win = G.windows(regions.select(*rid, "contig", F.col("rb").alias("ref_start"), F.col("re").alias("ref_end")), tiles, rid)
    r = regions.join(win, rid, "left").join(reads.select(*key, "seq"), key)
    sseq = F.when(F.col("is_rev"), reverse_complement("seq")).otherwise(F.col("seq"))
    ops = C.cigar_ops("cigar")
    x = nm_md(sseq, F.col("ref_seq"), ops)
    return r.withColumn("nm", x["nm"]).withColumn("md", x["md"]).drop("ref_seq", "seq")


def _hard_clip(cigar: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(cigar, r"^([0-9]+)S", "$1H"), r"([0-9]+)S$", "$1H")


def format_sam(records: DataFrame, reads: DataFrame, xa: DataFrame | None, key: list[str] = READ_KEY,
               soft_clip_supplementary: bool = False, carry: tuple[str, ...] = ()) -> DataFrame:
    """SAM rows of selected records plus one unmapped row for each read without a
    record: key, qname, flag, rname, pos, mapq, cigar, rnext, pnext, tlen, seq, qual,
    tag_list (ordered TAG:TYPE:VALUE strings) and tags (map), plus is_rev / rb / re /
    score / kind for the pairing step."""
    r = records
    if xa is not None:
        r = r.join(xa, [*key, "chain_id"], "left")
    else:
        r = r.withColumn("xa", F.lit(None).cast("string"))
    r = r.join(reads.select(*key, F.col("name").alias("qname"), "seq", "qual", "read_group"), key)
    supp = F.col("kind") == "supplementary"
    sseq = F.when(F.col("is_rev"), reverse_complement("seq")).otherwise(F.col("seq"))
    squal = F.when(F.col("is_rev"), F.reverse("qual")).otherwise(F.col("qual"))
    ops = C.cigar_ops("cigar")
    cl, cr = C.clip_left(ops), C.clip_right(ops)
    hard = supp & F.lit(not soft_clip_supplementary)
    cigar = F.when(hard, _hard_clip(F.col("cigar"))).otherwise(F.col("cigar"))
    seq_out = F.when(hard, F.expr("substring(sseq_, cl_ + 1, length(sseq_) - cl_ - cr_)")).otherwise(F.col("sseq_"))
    qual_out = F.when(F.col("squal_").isNull(), F.lit("*")).when(hard, F.expr("substring(squal_, cl_ + 1, length(squal_) - cl_ - cr_)")).otherwise(F.col("squal_"))
    # SA: the read's other reported records.
    sa_ent = F.concat(F.col("contig"), F.lit(","), (F.col("rb") + 1).cast("string"), F.lit(","),
                      F.when(F.col("is_rev"), "-").otherwise("+"), F.lit(","), F.col("cigar"), F.lit(","),
                      F.col("mapq").cast("string"), F.lit(","), F.col("nm").cast("string"), F.lit(";"))
    per_read = Window.partitionBy(*key)
    r = r.withColumn("sa_all", F.collect_list(F.struct("nth", sa_ent.alias("e"))).over(per_read))
    sa = F.array_join(F.transform(F.array_sort(F.filter("sa_all", lambda x: x["nth"] != F.col("nth"))), lambda x: x["e"]), "")
    tags = F.array_compact(F.array(
        F.concat(F.lit("NM:i:"), F.col("nm").cast("string")), F.concat(F.lit("MD:Z:"), F.col("md")),
        F.concat(F.lit("AS:i:"), F.col("score").cast("string")), F.concat(F.lit("XS:i:"), F.col("sub").cast("string")),
        F.when(F.col("read_group").isNotNull(), F.concat(F.lit("RG:Z:"), F.col("read_group"))),
        F.when(sa != "", F.concat(F.lit("SA:Z:"), sa)),
        F.concat(F.lit("XA:Z:"), F.col("xa"))))
    r = r.withColumn("sseq_", sseq).withColumn("squal_", squal).withColumn("cl_", cl).withColumn("cr_", cr)
    mapped = r.select(
        *key, "qname", (F.when(F.col("is_rev"), 16).otherwise(0) + F.when(supp, 2048).otherwise(0)).alias("flag"),
        F.col("contig").alias("rname"), (F.col("rb") + 1).alias("pos"), "mapq", cigar.alias("cigar"),
        F.lit("*").alias("rnext"), F.lit(0).alias("pnext"), F.lit(0).alias("tlen"), seq_out.alias("seq"), qual_out.alias("qual"),
        tags.alias("tag_list"), "is_rev", "rb", "re", "score", "kind", "nth", *carry)
    unmapped_reads = reads.join(records.select(*key).distinct(), key, "left_anti")
    unm = unmapped_reads.select(
        *key, F.col("name").alias("qname"), F.lit(4).alias("flag"), F.lit("*").alias("rname"), F.lit(0).alias("pos"),
        F.lit(0).alias("mapq"), F.lit("*").alias("cigar"), F.lit("*").alias("rnext"), F.lit(0).alias("pnext"),
        F.lit(0).alias("tlen"), "seq", F.coalesce("qual", F.lit("*")).alias("qual"),
        F.array_compact(F.array(F.when(F.col("read_group").isNotNull(), F.concat(F.lit("RG:Z:"), F.col("read_group"))))).alias("tag_list"),
        F.lit(False).alias("is_rev"), F.lit(None).cast("int").alias("rb"), F.lit(None).cast("int").alias("re"),
        F.lit(None).cast("int").alias("score"), F.lit("unmapped").alias("kind"), F.lit(1).alias("nth"),
        *[F.lit(None).alias(c) for c in carry])
    out = mapped.unionByName(unm)
    return out.withColumn("flag", F.col("flag").cast("int")).withColumn("pos", F.col("pos").cast("int")) \
        .withColumn("mapq", F.col("mapq").cast("int")).withColumn("pnext", F.col("pnext").cast("int")) \
        .withColumn("tlen", F.col("tlen").cast("int")) \
        .withColumn("tags", F.map_from_entries(F.transform("tag_list", lambda t: F.struct(
            F.substring_index(t, ":", 1).alias("k"), F.substring(t, 4, 1 << 30).alias("v")))))
