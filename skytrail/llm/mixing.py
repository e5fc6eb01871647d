"""Mix sources to target weights by capped water-filling, with seeded whole and partial repeats.

The mix is as large as all sources together. Each source has a weight and may be repeated at most
``max_epochs`` times. Sources whose weighted share lies above that limit are held at it, and what
they leave is shared by the others in proportion to their weights, until no source is above.

In a source that is wanted ``r`` times, every document is taken ``floor(r)`` times. For the rest,
documents are put in a seeded random order and taken once more until the wanted words are reached;
the one document on the cut gives only the words still missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytrail.llm.stored import stored

WORD = r"[^\x20\x09-\x0D]+"
#: Slices of the random order in which the cut is searched first; only one slice is then sorted.
SLICE_BITS = 12


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], max_epochs: int) -> DataFrame:
    """Target words per source by capped water-filling.

    ``sizes`` has one row per source (``source``, ``source_size``). Sources in code point order, null
    last, take the weights in turn. Clamping sources one after the other, in the order in which a
    rising common level would fill them, gives the level ``(budget - clamped) / open weights``. It
    rises while sources are rightly clamped and falls afterwards, so its maximum is the final level.
    """
    everything = Window.partitionBy()
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("turn"))
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onward = filling.rowsBetween(0, Window.unboundedFollowing)
    levels = (
        sizes.withColumn("turn", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
        .withColumn(
            "weight",
            F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.col("turn") % len(weights) + 1),
        )
        .withColumn("cap", F.col("source_size") * F.lit(float(max_epochs)))
        .withColumn("budget", F.sum("source_size").over(everything))
        .withColumn("clamped", F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
        .withColumn("level", (F.col("budget") - F.col("clamped")) / F.sum("weight").over(onward))
    )
    target = F.least("cap", F.col("weight") * F.max("level").over(everything))
    return levels.select("source", "source_size", "weight", target.alias("target"))


def _draw(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.col("doc_id"))


def _slice() -> Column:
    return F.shiftright(F.col("draw"), 64 - SLICE_BITS)


def mixing_plan(
    docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_epochs: int = 3, seed: int = 17
) -> DataFrame:
    """One row per source: its target and where the seeded order of its documents is cut.

    Reads ``doc_id``, ``source`` and ``text``. An empty table gives an empty plan. Only per-source and
    per-slice sums are brought together, so a source with most of the rows is no hot spot.
    """
    sized = stored(
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), _draw(seed).alias("draw")),
        "mixing_sizes",
    )
    slices = sized.groupBy("source", _slice().alias("slice")).agg(F.sum("size").alias("size"))
    targets = stored(
        source_targets(
            slices.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_epochs
        )
        .withColumn("whole", F.floor(F.try_divide("target", "source_size")))
        .withColumn("extra", F.round(F.col("target") - F.col("whole") * F.col("source_size")).cast("long")),
        "mixing_targets",
    )
    same_source = lambda left, right: left["source"].eqNullSafe(right["source"])

    def crossing(rows: DataFrame, order: list[str]) -> DataFrame:
        """Rows on which the running size of a source reaches the words still wanted."""
        running = Window.partitionBy("source").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
        return (
            rows.withColumn("missing", F.col("extra") - F.sum("size").over(running) + F.col("size"))
            .where("missing > 0 and missing <= size")
        )

    wanted = targets.where("extra > 0").select("source", "extra")
    cut_slices = stored(
        crossing(slices.join(wanted, same_source(slices, wanted)).drop(wanted["source"]), ["slice"])
        .select("source", F.col("slice").alias("cut_slice"), F.col("missing").alias("extra")),
        "mixing_slices",
    )
    in_slice = sized.join(
        cut_slices, same_source(sized, cut_slices) & (_slice() == F.col("cut_slice"))
    ).drop(cut_slices["source"])
    cuts = crossing(in_slice, ["draw", "doc_id"]).groupBy("source").agg(
        F.min(F.struct(F.col("draw").alias("draw"), F.col("doc_id").alias("doc_id"))).alias("cut"),
        F.min("missing").alias("cut_words"),
    )
    return stored(
        targets.join(cuts, same_source(targets, cuts), "left").drop(cuts["source"]), "mixing_plan"
    )


def with_taken_words(docs: DataFrame, plan: DataFrame, seed: int = 17) -> DataFrame:
    """``docs`` with size, source_size, target and taken (words the mix takes, repeats counted).

    Columns of these names in ``docs`` are replaced. A document without words is taken 0 times.
    """
    plan = plan.select(
        F.col("source").alias("plan_source"), "source_size", "target", "whole", "cut", "cut_words"
    )
    rows = docs.drop("source_size", "target", "whole", "cut", "cut_words", "plan_source")
    place = F.struct(_draw(seed).alias("draw"), F.col("doc_id").alias("doc_id"))
    once_more = (
        F.when(place < F.col("cut"), F.col("size"))
        .when(place == F.col("cut"), F.col("cut_words"))
        .otherwise(F.lit(0))
    )
    return (
        rows.withColumn("size", word_count(F.col("text")))
        .join(plan, rows["source"].eqNullSafe(plan["plan_source"]))
        .withColumn("taken", F.coalesce(F.col("size") * F.col("whole"), F.lit(0)) + once_more)
        .drop("plan_source", "whole", "cut", "cut_words")
    )


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mix itself: each document as often as it is taken, in whole copies.

    The document on a source's cut is rounded to whole copies. Copies keep their ``doc_id``.
    """
    seed = settings.get("seed", 17)
    # Columns of the documents stay together, whatever their names.
    whole_rows = docs.select("doc_id", "source", "text", F.struct(*docs.columns).alias("document"))
    taken = with_taken_words(whole_rows, mixing_plan(docs, **settings), seed)
    copies = F.coalesce(F.round(F.try_divide("taken", "size")), F.lit(0)).cast("int")
    return (
        taken.withColumn("copy", F.explode(F.array_repeat(F.lit(1), copies))).select("document.*")
    )


def source_mix(spark, sf_dir: str) -> DataFrame:
    """How many words a 5:2:1 mix with at most three epochs takes from every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "source", "text")
    return with_taken_words(docs, mixing_plan(docs)).select(
        "doc_id", "size", "source_size", "target", "taken"
    )
