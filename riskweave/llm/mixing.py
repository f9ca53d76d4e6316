"""Mix document sources to target weights with a cap on how often a source may repeat."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskweave.session import stored

from .components import sized

#: A word is a run of characters other than ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
#: Draws are rounded to this many bins per source; a large source's words are met to within a bin.
DRAW_BINS = 1024
SEED = 17


def word_count(text: Column) -> Column:
    """Words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def fill_level(sources: DataFrame, budget: float) -> float:
    """Words per unit of weight at which ``least(cap, level * weight)`` adds up to the budget.

    Water-filling: sources above their cap are clamped to it and what they
    leave is shared by the others in proportion to weight, until no further
    source is clamped. Only two sums reach the driver in each step. Infinite
    where the caps together do not exceed the budget.
    """
    level = 0.0
    while True:
        clamped = F.col("cap") <= F.lit(level) * F.col("weight")
        full, free = sources.agg(
            F.sum(F.when(clamped, F.col("cap"))), F.sum(F.when(~clamped, F.col("weight")))
        ).first()
        if not free:
            return float("inf")
        raised = (budget - (full or 0.0)) / free
        if raised <= level:
            return level
        level = raised


def draw_bin(doc_id: Column, seed: int) -> Column:
    """A document's seeded draw."""
    return F.pmod(F.xxhash64(doc_id, F.lit(seed)), F.lit(DRAW_BINS)).cast("int")


def mix_sources(
    docs: DataFrame, weights: DataFrame, share: float = 1.5, max_epochs: int = 2, seed: int = SEED
) -> DataFrame:
    """How often each document enters a mix whose sources meet their target weights.

    ``docs`` has doc_id, source and size (words); ``weights`` has source and
    weight (> 0), one row per source. The mix aims at ``share`` times all
    words. A source's target never exceeds ``max_epochs`` times its words. Every document is taken the whole
    number of times its source is repeated; the fractional rest takes the
    documents with the smallest seeded draws until the source's target is met.

    Returns doc_id, source, size, source_size, target, copies and taken. A
    null source is a source of its own; a source without a weight or without
    words is not taken; rows that repeat a doc_id share its draw; an empty
    table gives no rows. Equal inputs give equal mixes.
    """
    drawn = docs.select("doc_id", "source", "size", draw_bin(F.col("doc_id"), seed).alias("bin"))
    plan = copy_plan(drawn, weights, share, max_epochs)
    return (
        drawn.alias("d")
        .join(sized(plan).alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")) & (F.col("d.bin") == F.col("p.bin")))
        .select("doc_id", "d.source", "size", "source_size", "target", "copies")
        .withColumn("taken", F.col("copies") * F.col("size"))
    )


def copy_plan(drawn: DataFrame, weights: DataFrame, share: float = 1.5, max_epochs: int = 2) -> DataFrame:
    """source, bin, source_size, target and copies: how often documents of each source and draw are taken.

    ``drawn`` has source, bin and size of every document. The plan has at most
    DRAW_BINS rows a source, however many documents there are.
    """
    bins = stored(drawn.groupBy("source", "bin").agg(F.sum("size").alias("words")), "mix-bins")
    totals = bins.groupBy("source").agg(F.sum("words").alias("source_size")).alias("t")
    sources = stored(
        totals.join(weights.alias("w"), F.col("t.source").eqNullSafe(F.col("w.source")), "left").select(
            "t.source", "source_size", F.coalesce("weight", F.lit(0)).cast("double").alias("weight"),
            F.when(F.col("weight") > 0, F.col("source_size") * F.lit(float(max_epochs))).otherwise(0.0).alias("cap"),
        ),
        "mix-sources",
    )
    budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    level = fill_level(sources.where("cap > 0"), budget)
    target = F.when(F.col("weight") > 0, F.least("cap", F.lit(level) * F.col("weight"))).otherwise(0.0)
    rates = sources.select("source", "source_size", target.alias("target")).withColumn(
        "epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    )
    # The fractional part takes bins in order while they fit, then the one further bin that best fills the gap.
    by_source = Window.partitionBy("source")
    fitted = (
        bins.alias("b").join(rates.alias("r"), F.col("b.source").eqNullSafe(F.col("r.source")))
        .select("b.source", "bin", "words", "source_size", "target", "epochs")
        .withColumn("wanted", F.col("target") - F.col("epochs") * F.col("source_size"))
        .withColumn("small", (F.col("wanted") > 0) & (F.col("words") <= F.col("wanted")))
        .withColumn("upto", F.sum(F.when(F.col("small"), F.col("words"))).over(by_source.orderBy("bin")))
        .withColumn("fits", F.col("small") & (F.col("upto") <= F.col("wanted")))
        .withColumn("gap", F.col("wanted") - F.coalesce(F.sum(F.when(F.col("fits"), F.col("words"))).over(by_source), F.lit(0)))
        .withColumn("miss", F.abs(F.col("gap") - F.col("words")))
        .withColumn("filler", F.when(~F.col("fits") & (F.col("miss") < F.col("gap")), F.struct("miss", "bin")))
        .withColumn("best", F.min("filler").over(by_source))
    )
    taken = F.col("fits") | F.coalesce(F.col("filler") == F.col("best"), F.lit(False))
    return stored(
        fitted.select("source", "bin", "source_size", "target", (F.col("epochs") + taken.cast("int")).alias("copies")),
        "mix-plan",
    )


def cycled_weights(docs: DataFrame, cycle: tuple[float, ...] = (3, 1, 2)) -> DataFrame:
    """Weights for the sources of ``docs`` in code point order, null last, repeating ``cycle``.

    Ranks one row per source, not the documents.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, cycle)), (place % len(cycle) + 1).cast("int"))
    return docs.select("source").distinct().select("source", weight.alias("weight"))


def mix_corpus(docs: DataFrame) -> DataFrame:
    """Copies per document of a corpus mixed to 150% of its words, no source repeated more than twice."""
    sizes = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-sizes")
    return mix_sources(sizes, cycled_weights(sizes))


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that the weighted mix takes of every document."""
    mixed = mix_corpus(spark.read.parquet(f"{root}/documents.parquet"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as the mix takes it.

    Rows that share doc_id and source share their copies. Texts stay where
    they are: only the plan of copies travels.
    """
    bin_ = draw_bin(F.col("doc_id"), SEED).alias("bin")
    drawn = stored(docs.select("source", bin_, word_count(F.col("text")).alias("size")), "mix-sizes")
    plan = sized(copy_plan(drawn, cycled_weights(drawn)).where("copies > 0"))
    rows = docs.select(F.struct("*").alias("doc"), bin_)
    return (
        rows.join(plan, F.col("doc.source").eqNullSafe(plan["source"]) & (rows["bin"] == plan["bin"]))
        .select("doc", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
        .select("doc.*")
    )
