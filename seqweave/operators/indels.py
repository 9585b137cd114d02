"""Small insertions and deletions shown by alignments, in leftmost form."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import cigar as C
from ..session import cut_lineage
from . import genome as G
from .coverage import cigar_runs, informative

CHANGE = ["rname", "start", "deleted", "bases"]
STRETCH = 256


def steps_left(before: str, bases: str) -> int:
    """How far a change of ``bases`` can move left over ``before``, the genome up to it."""
    n = 0
    while n < len(before) and before[-1 - n] == bases[-1 - n % len(bases)]:
        n += 1
    return n


def _move(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in batches:
        moved = [steps_left(t, w) for t, w in zip(b["before"], b["bases"])]
        turns = [n % len(w) for n, w in zip(moved, b["bases"])]
        yield b.drop(columns="before").assign(start=(b["start"] - moved).astype("int32"), anchor=[t[-1 - n:len(t) - n] for t, n in zip(b["before"], moved)],
                                              bases=[w[-k:] + w[:-k] if k else w for w, k in zip(b["bases"], turns)])


def leftmost(changes: DataFrame, tiles: DataFrame) -> DataFrame:
    """Move each change to the leftmost place behind the contig's first base that gives the same contig.

    ``changes`` holds distinct ``rname, start, deleted, bases``: the 0-based genome base before which the
    change lies, the number of deleted genome bases and, for insertions, the inserted ones.  Both kinds
    move one base left when the base before them equals their last one.  A change that reaches
    the start of its genome tile goes on in the next tile, so a long repeat costs more steps and never a
    wider row.  Returns the changes with ``left`` (its start there), ``moved`` (deleted or inserted
    bases there) and ``anchor`` (the base before); changes without such a place are left out."""
    c = changes.withColumn("id", F.struct(*CHANGE))
    spans = c.select("id", F.col("rname").alias("contig"), F.col("start").alias("ref_start"), (F.col("start") + F.col("deleted") + 1).alias("ref_end"))
    c = c.join(G.windows(spans, tiles, ["id"]), "id", "left").withColumn("under", F.coalesce(F.upper("ref_seq"), F.lit("")))
    c = c.where(F.length("under") >= F.col("deleted"))
    after = F.expr("substring(under, deleted + 1, 1)")
    bases = F.when(F.col("deleted") > 0, F.expr("left(under, deleted)")).otherwise(F.col("bases"))
    c = c.select("id", "rname", "start", bases.alias("bases"), after.alias("after"))
    # A change before the first base can only move right, past a base equal to its own first one.
    first = F.col("start") == 0
    c = c.where(~first | (F.col("after") == F.expr("left(bases, 1)"))).select(
        "id", "rname", F.when(first, 1).otherwise(F.col("start")).alias("start"),
        F.when(first, F.expr("concat(substring(bases, 2), left(bases, 1))")).otherwise(F.col("bases")).alias("bases"))
    t = tiles.select(F.col("contig").alias("rname"), "tile", "tstart", F.upper("seq").alias("tseq"))
    done, todo = None, cut_lineage(c)
    while True:
        # The first base of a contig is the anchor of a change behind it and is never passed.
        j = todo.withColumn("tile", F.floor((F.col("start") - 1) / G.TILE)).join(t, ["rname", "tile"])
        before = F.expr("substring(tseq, 1, cast(start - tstart as int))")
        low = F.when(F.col("tstart") == 0, F.expr("concat('^', substring(before, 2))")).otherwise(F.col("before"))
        j = j.withColumn("before", before).withColumn("edge", F.expr("left(before, 1)")).withColumn("before", low)
        schema = j.select("id", "rname", "start", "bases", "tstart", "edge", F.lit("").alias("anchor")).schema
        moved = cut_lineage(j.select("id", "rname", "start", "bases", "tstart", "edge", "before").mapInPandas(
            lambda bs: (b[schema.names] for b in _move(bs)), schema))
        settled = moved.where("start > tstart").select(
            "id", F.col("start").alias("left"), F.col("bases").alias("moved"), F.when(F.col("anchor") == "^", F.col("edge")).otherwise(F.col("anchor")).alias("anchor"))
        done = settled if done is None else done.unionByName(settled)
        todo = moved.where("start = tstart").select("id", "rname", "start", "bases")
        if todo.isEmpty():
            return done.select("id.*", "left", "moved", "anchor")


def indel_table(records: DataFrame, tiles: DataFrame) -> DataFrame:
    """Insertions and deletions per file with the records for (``support``) and in all (``depth``).

    Only distinct changes are moved to their leftmost place.  Records that span a change meet it
    through the stretches of the genome that they cover, equal spans counted together."""
    key = ["path", "line_no"]
    r = informative(records).withColumn("first", F.col("pos")).withColumn("last", F.col("pos") - 1 + C.ref_length(C.cigar_ops("cigar")))
    shown = r.select(*key, "rname", "first", "last", "seq", F.explode(cigar_runs("cigar", "ID")).alias("c")).where("c.n > 0")
    inserted = F.col("c.op") == "I"
    shown = cut_lineage(shown.select(
        *key, "rname", "first", "last", (F.col("first") - 1 + F.col("c.r")).alias("start"), F.when(inserted, 0).otherwise(F.col("c.n")).alias("deleted"),
        F.when(inserted, F.upper(F.expr("substring(seq, c.q + 1, c.n)"))).otherwise("").alias("bases")).where("deleted > 0 or bases != ''"))
    places = leftmost(shown.select(*CHANGE).distinct(), tiles)
    gone = F.col("deleted") > 0
    places = places.select(*CHANGE, F.col("left").alias("at"), F.when(gone, F.concat("anchor", "moved")).otherwise(F.col("anchor")).alias("ref"),
                           F.when(gone, F.col("anchor")).otherwise(F.concat("anchor", "moved")).alias("alt"))
    variant = ["path", "rname", "at", "ref", "alt"]
    until = F.col("at") + F.length("ref")  # the first base after the change, 1-based
    shown = cut_lineage(shown.join(places, CHANGE).select(*key, *variant[1:], "first", "last").distinct())
    outside = (F.col("first") > F.col("at")) | (F.col("last") < until)
    support = shown.groupBy(*variant).agg(F.count("*").alias("support"), F.count_if(outside).alias("outside"))
    stretch = lambda at: F.floor(at / STRETCH)
    spans = r.groupBy("path", "rname", "first", "last").agg(F.count("*").alias("n"))
    spans = spans.withColumn("stretch", F.explode(F.sequence(stretch(F.col("first")), stretch(F.greatest("first", "last")))))
    over = support.withColumn("stretch", stretch(F.col("at"))).join(spans, ["path", "rname", "stretch"]).where(~outside)
    table = support.join(over.groupBy(*variant).agg(F.sum("n").alias("over")), variant, "left")
    depth = F.col("outside") + F.coalesce("over", F.lit(0))
    return table.select("path", "rname", F.col("at").cast("int").alias("pos"), "ref", "alt", "support", depth.alias("depth"), (F.col("support") / depth).alias("fraction"))
