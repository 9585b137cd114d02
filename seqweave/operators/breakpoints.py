"""Places where reads join distant parts of the genome."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import cigar as C
from ..session import cut_lineage
from .alignments import REVERSE, bit
from .coverage import aligned_blocks, usable

ENDS = ["path", "rname1", "side1", "rname2", "side2"]


def junctions(records: DataFrame) -> DataFrame:
    """path, qname and both ends of every junction between neighbouring parts of a split read.

    A part is one mapped record; parts are taken in the order in which the read was sequenced, hard
    and soft clips counted, so the strand that a record is stored on does not matter."""
    ops = C.cigar_ops("cigar")
    hard = F.when(F.get(ops, 0)["op"] == "H", F.get(ops, 0)["len"]).otherwise(0)
    p = usable(records).select("path", "line_no", "qname", F.col("flag").bitwiseAND(0xC0).alias("mate"), "rname", "pos", bit("flag", REVERSE).alias("rev"),
                               hard.alias("hard"), C.sum_ops(ops, "MISH=X").alias("length"), aligned_blocks("cigar").alias("blocks")).where(F.size("blocks") > 0)
    head, tail = F.get("blocks", F.lit(0)), F.try_element_at("blocks", F.lit(-1))
    low, high = F.col("hard") + head["q"], F.col("hard") + tail["q"] + tail["n"] - 1
    left, right = F.col("pos") + head["r"], F.col("pos") + tail["r"] + tail["n"] - 1
    turned = lambda a, b: F.when(F.col("rev"), a).otherwise(b)
    p = p.select("path", "line_no", "qname", "mate", "rname", turned(F.col("length") - 1 - high, low).alias("begin"), turned(F.col("length") - 1 - low, high).alias("end"),
                 F.struct("rname", turned(right, left).cast("int").alias("pos"), turned(F.lit("left"), F.lit("right")).alias("side")).alias("starts"),
                 F.struct("rname", turned(left, right).cast("int").alias("pos"), turned(F.lit("right"), F.lit("left")).alias("side")).alias("stops"))
    order = Window.partitionBy("path", "qname", "mate").orderBy("begin", "end", "starts", "line_no")
    j = p.withColumn("next", F.lead("starts").over(order)).where("next is not null")
    j = j.select("path", "qname", F.least("stops", "next").alias("a"), F.greatest("stops", "next").alias("b"))
    return j.select("path", "qname", *[F.col(f"{e}.{c}").alias(f"{c}{i}") for i, e in ((1, "a"), (2, "b")) for c in ("rname", "pos", "side")])


def linked_groups(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``id, label``: the smallest id that each of ``nodes`` reaches over ``links`` (``a, b``, both ways).

    Every pass takes the smallest label among the neighbours, then the label of that label, so long
    chains take few passes; it ends when no label changes."""
    labels = cut_lineage(nodes.select("id", F.col("id").alias("label")))
    while True:
        near = links.join(labels.select(F.col("id").alias("b"), "label"), "b").groupBy(F.col("a").alias("id")).agg(F.min("label").alias("near"))
        new = labels.join(near, "id", "left").select("id", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        jump = new.select(F.col("id").alias("label"), F.col("label").alias("further"))
        new = cut_lineage(new.join(jump, "label").select("id", "old", F.least("label", "further").alias("label")))
        labels = new.select("id", "label")
        if new.where("old != label").isEmpty():
            return labels


def merged_breakpoints(found: DataFrame, slack: int = 10) -> DataFrame:
    """One row per group of :func:`junctions` whose positions differ by at most ``slack`` at both ends,
    also through others, placed where most reads put it.

    Only distinct pairs of positions are compared, each with those in its own and the neighbouring
    cells of ``slack + 1`` bases; two positions in a cell have a bounded number of partners."""
    at = [*ENDS, "pos1", "pos2"]
    nodes = cut_lineage(found.groupBy(*at).agg(F.count_distinct("qname").alias("n")).withColumn("id", F.monotonically_increasing_id()))
    cell = lambda c: F.floor(F.col(c) / (slack + 1))
    here = nodes.select("id", *at, cell("pos1").alias("c1"), cell("pos2").alias("c2"))
    around = lambda c: F.explode(F.sequence(cell(c) - 1, cell(c) + 1))
    other = nodes.select(F.col("id").alias("b"), *ENDS, F.col("pos1").alias("o1"), F.col("pos2").alias("o2"), around("pos1").alias("c1")).withColumn(
        "c2", F.explode(F.sequence(F.floor(F.col("o2") / (slack + 1)) - 1, F.floor(F.col("o2") / (slack + 1)) + 1)))
    links = here.join(other, [*ENDS, "c1", "c2"]).where(
        (F.col("id") != F.col("b")) & (F.abs(F.col("pos1") - F.col("o1")) <= slack) & (F.abs(F.col("pos2") - F.col("o2")) <= slack))
    labels = linked_groups(nodes, cut_lineage(links.select(F.col("id").alias("a"), "b")))
    nodes = cut_lineage(nodes.join(labels, "id"))
    best = nodes.groupBy("label", *ENDS).agg(F.min(F.struct(-F.col("n"), "pos1", "pos2")).alias("best"))
    reads = found.join(nodes.select(*at, "label"), at).groupBy("label").agg(F.count_distinct("qname").alias("n_reads"))
    return best.join(reads, "label").select("path", "rname1", "best.pos1", "side1", "rname2", "best.pos2", "side2", "n_reads")
