"""Mixing sources to target weights by weighted sampling without replacement.

Every source gets a token budget from its weight. Whole passes over a source come first; what the
budget leaves over is filled with the documents of the smallest exponential keys, which is
weighted sampling without replacement: a document's key is exponentially distributed with its
quality weight as rate. All steps are built-in column expressions, aggregations and joins.

No source is gathered in one task. Keys fall into ``SLICES`` ordered slices; slice totals show in
which slice a source's budget ends, and only that slice's documents are put in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mirrorfolio.session import materialize

MOST_REPEATS = 3
SOURCE_WEIGHTS = (1, 2, 3)
SLICES = 4096
TOKEN = r"[^\x20\x09-\x0D]+"


def tokens(text: str = "text") -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(TOKEN)), F.lit(0)).cast("long")


def text_quality(n_tokens: Column, text: str = "text") -> Column:
    """Quality weight in (0, 1]: near 1 for words of usual length, small for very long or short ones."""
    mean = F.length(text) / F.greatest(n_tokens, F.lit(1))
    return F.coalesce(F.greatest(F.exp(-F.abs(F.log(F.greatest(mean, F.lit(0.1)) / 6))), F.lit(0.05)), F.lit(0.05))


def budgets(sizes: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS, most: float = MOST_REPEATS) -> DataFrame:
    """Token budget of each source from its size (source, source_size).

    Sources in code-point order, null last, take the weights in turn. The budgets share the total
    of all sizes by weight; none exceeds ``most`` times its source, and the excess is shared again
    among the others. Taken in order of size over weight, the sources that reach their limit come
    first, so the rate of the first one below its limit is the final rate of all that follow.
    The windows hold one row for each source.
    """
    by_name = Window.orderBy(F.col("source").cast("binary").asc_nulls_last())
    by_need = Window.orderBy("need", "place")
    everything = Window.partitionBy()
    limit = most * F.col("source_size")
    return (
        sizes.withColumn("place", F.row_number().over(by_name) - 1)
        .withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), F.col("place") % len(weights)))
        .withColumn("need", F.col("source_size") / F.col("weight"))
        .withColumn("before", F.coalesce(F.sum(limit).over(by_need.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .withColumn("rate", (F.sum("source_size").over(everything) - F.col("before")) / F.sum("weight").over(by_need.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("first_below", F.min(F.when(F.col("rate") * F.col("weight") < limit, F.struct("need", "place", "rate"))).over(everything))
        .select("source", "source_size", F.coalesce(F.least(limit, F.col("first_below.rate") * F.col("weight")), limit).cast("double").alias("target"))
    )


def _keyed(docs: DataFrame, seed: int) -> DataFrame:
    """``docs`` as one struct column, with source, size and the exponential key of each row."""
    uniform = (F.pmod(F.xxhash64("row.doc_id", "row.text", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return (
        docs.select(F.struct("*").alias("row"), F.col("source").cast("string").alias("source"), tokens().alias("size"))
        .withColumn("key", -F.log(uniform) / text_quality(F.col("size"), "row.text"))
        .withColumn("slice", F.floor(SLICES * F.col("key") / (1 + F.col("key"))).cast("int"))
    )


def _cuts(keyed: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """Per source its budget, its number of whole passes and the key at which the rest ends.

    Rows of that very key (one, but for repeated rows) share ``cut_rest`` of their ``cut_size``.
    """
    slices = materialize(keyed.groupBy("source", "slice").agg(F.sum("size").alias("slice_size")))
    plan = (
        budgets(slices.groupBy("source").agg(F.sum("slice_size").alias("source_size")), weights, most)
        .withColumn("passes", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
        .withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size"))
    )
    in_order = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)  # at most SLICES rows
    last = (
        slices.withColumn("before", F.coalesce(F.sum("slice_size").over(in_order), F.lit(0)))
        .join(plan.select(F.col("source").alias("name"), "rest"), F.col("source").eqNullSafe(F.col("name")))
        .where("before < rest and rest <= before + slice_size")
        .select("name", F.col("slice").alias("last_slice"), (F.col("rest") - F.col("before")).alias("left"))
    )
    by_key = Window.partitionBy("name").orderBy("key")  # the rows of one slice
    ends = (
        keyed.select("source", "slice", "key", "size")
        .join(materialize(last), F.col("source").eqNullSafe(F.col("name")) & (F.col("slice") == F.col("last_slice")))
        .groupBy("name", "left", "key")
        .agg(F.sum("size").alias("cut_size"))
        .withColumn("upto", F.sum("cut_size").over(by_key))
        .where("upto >= left")
        .groupBy("name")
        .agg(F.min(F.struct("key", "cut_size", (F.col("left") - F.col("upto") + F.col("cut_size")).alias("cut_rest"))).alias("cut"))
    )
    return materialize(
        plan.join(ends, F.col("source").eqNullSafe(F.col("name")), "left")
        .select(F.col("source").alias("name"), "source_size", "target", "passes", F.col("cut.key").alias("cut_key"), (F.col("cut.cut_rest") / F.col("cut.cut_size")).alias("cut_share"))
    )


def _share() -> Column:
    """The part of a document that is taken beyond the whole passes."""
    return F.when(F.col("key") < F.col("cut_key"), 1.0).when(F.col("key") == F.col("cut_key"), F.col("cut_share")).otherwise(0.0)


def source_mix(docs: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS, most: float = MOST_REPEATS, seed: int = 7) -> DataFrame:
    """Per row of ``docs`` (doc_id, text, source), how many of its tokens the mix takes.

    Returns doc_id; size, its tokens; source_size and target, the size and the budget of its
    source; taken, its tokens in the mix, repeats counted. The document at which a budget ends is
    taken in part, so that a source meets its budget but for rounding. Reruns agree.

    A null source is a source of its own, the last in order. Null, empty and blank texts have size
    0 and give nothing. Repeated rows are each counted, and share alike where a budget ends.
    """
    keyed = materialize(_keyed(docs.select("doc_id", "text", "source"), seed).select("row.doc_id", "source", "size", "key", "slice"))
    return keyed.join(F.broadcast(_cuts(keyed, weights, most)), F.col("source").eqNullSafe(F.col("name"))).select(
        "doc_id", "size", "source_size", "target", F.round(F.col("size") * (F.col("passes") + _share())).cast("long").alias("taken")
    )


def mix_sources(docs: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS, most: float = MOST_REPEATS, seed: int = 7) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as its source's budget takes it.

    Texts stay whole: a document that ``source_mix`` takes in part is in if half of it is taken.
    """
    keyed = _keyed(docs, seed)
    narrow = materialize(keyed.select("source", "size", "key", "slice"))
    copies = (F.col("passes") + F.round(_share())).cast("int")
    return (
        keyed.join(F.broadcast(_cuts(narrow, weights, most)), F.col("source").eqNullSafe(F.col("name")))
        .withColumn("copies", copies)
        .where("copies > 0")
        .select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
        .select("row.*")
    )
