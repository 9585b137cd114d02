"""Mixing sources by temperature, without cutting any block short unless a budget asks for it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seqweave.llm.storage import stored
from seqweave.session import cut_lineage

BLOCK_ROWS = 10_000


def _log_weight(exponent: float):
    return F.col("log_share") * F.lit(float(exponent))


def fit_exponent(sources: DataFrame, entropy: float | None = None, max_repeats: float | None = None,
                 budget: float | None = None, most: float = 8.0) -> float:
    """Exponent ``x`` for which weights proportional to ``share ** x`` meet the target.

    ``sources`` has ``tokens`` and ``log_share`` per source.  With ``entropy`` (in nats) the
    weights get this entropy, or the nearest one within reach of exponents 0 to ``most``.  With
    ``max_repeats`` the result is the flattest mixture, between uniform and proportional, in
    which no source is read more often than that.  Both fall as the exponent grows, so each
    pass over the sources tests 15 exponents at once and keeps the interval with the target.
    """
    low, high = 0.0, most if entropy is not None else 1.0
    for _ in range(6):
        tries = [low + (high - low) * i / 16 for i in range(1, 16)]
        columns = []
        for x in tries:
            w = F.exp(_log_weight(x))
            if entropy is not None:
                columns.append(F.log(F.sum(w)) - F.sum(w * _log_weight(x)) / F.sum(w))
            elif budget is None:
                rate = _log_weight(x - 1)
                columns.append(F.exp(F.max(rate) - F.min(rate)))
            else:
                columns.append(F.max(w / F.col("tokens")) * F.lit(float(budget)) / F.sum(w))
        target = entropy if entropy is not None else max_repeats
        over = [v is not None and v > target for v in sources.agg(*columns).first()]
        at = sum(over)
        low, high = ([low, *tries][at], [*tries, high][at])
    return high


def mix_sources(docs: DataFrame, entropy: float | None = None, max_repeats: float | None = None, budget: int | None = None,
                seed: int = 0, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """Choose how often and in which order documents are read so that sources meet a target mix.

    Source token shares are raised to the exponent that meets ``entropy`` or ``max_repeats``
    (see :func:`fit_exponent`) and normalised.  ``budget`` is the number of tokens to read; the
    default is the smallest one that reads every source at least once in full.  Each source
    is read in passes.  A pass visits its documents in a keyed random order, block by block;
    the last pass ends with the document that fills the source's share of the budget.

    Returns ``doc_id, source, pass, block, tokens`` and ``position`` in [0, 1): documents
    ordered by position keep the mix in every stretch of the output.  Tokens are runs of
    characters other than white space.  A null source is a source of its own.  Documents
    without tokens are read along; a source that has no others is read once.  Ids repeated in
    the input count once.
    """
    if (entropy is None) == (max_repeats is None):
        raise ValueError("give either entropy or max_repeats")
    counted = stored(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(source_col).alias("source"),
                                 F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(r"\S+")).cast("long").alias("tokens"))
                     .dropDuplicates(["doc_id"]), "token_counts")
    sources = counted.groupBy("source").agg(F.sum("tokens").alias("source_tokens"), F.count("*").alias("rows"))
    total = counted.agg(F.sum("tokens")).first()[0] or 0
    sources = cut_lineage(sources.select("source", "rows", F.col("source_tokens").alias("tokens"),
                                         F.log(F.expr("nullif(source_tokens, 0)") / F.lit(float(max(total, 1)))).alias("log_share")))
    full = sources.where("tokens > 0")
    exponent = fit_exponent(full, entropy, max_repeats, budget)
    rate = F.exp(_log_weight(exponent)) / F.col("tokens")
    scale = full.agg((F.lit(float(budget)) / F.sum(F.exp(_log_weight(exponent)))) if budget is not None else 1 / F.min(rate)).first()[0]
    # Rounding absorbs the last digits, so that a source meant to be read in full is not cut by one document.
    plan = sources.select(F.col("source").alias("_source"), F.col("tokens").alias("source_tokens"),
                          F.ceil(F.col("rows") / BLOCK_ROWS).alias("blocks"),
                          F.coalesce(F.round(rate * F.lit(scale), 9), F.lit(1.0)).alias("reads"))
    order = F.xxhash64("doc_id", "pass", F.lit(seed))
    visits = (counted.join(plan, F.col("source").eqNullSafe(F.col("_source")))
              .withColumn("pass", F.explode(F.expr("sequence(0, greatest(cast(ceil(reads) as int), 1) - 1)")))
              .withColumn("order", order).withColumn("block", F.pmod("order", "blocks")))
    key = ["source", "pass", "block"]
    sums = visits.groupBy(*key).agg(F.sum("tokens").alias("block_tokens"))
    before = F.coalesce(F.sum("block_tokens").over(Window.partitionBy("source", "pass").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = sums.select(F.col("source").alias("_s"), F.col("pass").alias("_p"), F.col("block").alias("_b"), before.alias("block_start"))
    inside = Window.partitionBy(*key).orderBy("order", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = visits.withColumn("inside", F.coalesce(F.sum("tokens").over(inside), F.lit(0))).join(
        starts, F.col("source").eqNullSafe(F.col("_s")) & (F.col("pass") == F.col("_p")) & (F.col("block") == F.col("_b")))
    done = F.col("pass") + (F.col("block_start") + F.col("inside")) / F.greatest("source_tokens", F.lit(1))
    return (placed.withColumn("done", done).where("done < reads or pass + 1 <= reads")
            .select("doc_id", "source", "pass", "block", "tokens",
                    F.least(F.col("done") / F.col("reads"), F.lit(1 - 1e-12)).alias("position")))


def balanced_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Mix the sources of ``documents`` as evenly as two reads of the smallest source allow."""
    return mix_sources(spark.read.parquet(f"{folder}/documents.parquet"), max_repeats=2.0)
