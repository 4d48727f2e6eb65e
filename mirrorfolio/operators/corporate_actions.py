"""Corporate actions read from the holdings themselves: new identifiers of a company, and stock splits.

No single report tells them apart from a trade. But when many managers' positions change in exactly
the same way between the same two reports, the company did it and not the managers. Both searches
take the positions of ``ownership.reported_positions``, which stand beside those of the report before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mirrorfolio.session import materialize

LEAST_MANAGERS = 3
MOST_SPLIT = 50
RATIO = "struct<new:bigint,old:bigint,turn:int>"


def identifier_passes(positions: DataFrame) -> DataFrame:
    """How many managers pass one cusip's shares on to another: (cusip, heir, n_managers).

    Between two reports, a position ends and another begins with the same number of shares, and no
    other position that ends or begins there has that number.
    """
    moved = positions.where(F.col("previous_period").isNotNull() & (F.col("now") != F.col("before")))
    return (
        moved.withColumn("number", F.when(F.col("now"), F.col("shares")).otherwise(F.col("previous_shares"))).where("number > 0")
        .groupBy("cik", "periodofreport", "number")
        .agg(F.count_if("before").alias("n_ended"), F.count_if("now").alias("n_begun"),
             F.max(F.when(F.col("before"), F.col("cusip"))).alias("cusip"), F.max(F.when(F.col("now"), F.col("cusip"))).alias("heir"))
        .where("n_ended = 1 and n_begun = 1")
        .groupBy("cusip", "heir").agg(F.countDistinct("cik").alias("n_managers"))
    )


def _ahead_of_others(key: str):
    """True for the pair with more managers than any other pair of the same ``key``."""
    order = Window.partitionBy(key).orderBy(F.desc("n_managers"))
    return (F.row_number().over(order) == 1) & (F.col("n_managers") > F.coalesce(F.lead("n_managers").over(order), F.lit(0)))


def successors(positions: DataFrame, least_managers: int = LEAST_MANAGERS) -> DataFrame:
    """The successor of each cusip that has one: (cusip, successor, n_managers).

    It takes at least ``least_managers`` managers, more than pass the cusip on to any other one or any
    other one to the successor, and the successor must first be reported later than the cusip.
    """
    first = positions.where("now").groupBy("cusip").agg(F.min("periodofreport").alias("first"))
    return (
        identifier_passes(positions)
        .withColumns({"chosen": _ahead_of_others("cusip"), "choosing": _ahead_of_others("heir")})
        .where(F.col("chosen") & F.col("choosing") & (F.col("n_managers") >= least_managers))
        .join(first, "cusip").join(first.select(F.col("cusip").alias("heir"), F.col("first").alias("heir_first")), "heir")
        .where("heir_first > first")
        .select("cusip", F.col("heir").alias("successor"), "n_managers")
    )


def chain_ends(links: DataFrame) -> DataFrame:
    """Where each chain of successors ends: (cusip, current_cusip, chain_length) for cusips with a successor.

    Every turn doubles the stretch that a cusip looks ahead, so a chain of a thousand takes ten turns.
    Successors are first reported later than what they follow, so there are no circles.
    """
    ahead = materialize(links.select("cusip", F.col("successor").alias("current_cusip"), F.lit(1).alias("chain_length")))
    while True:
        further = ahead.select(F.col("cusip").alias("current_cusip"), F.col("current_cusip").alias("next"), F.col("chain_length").alias("more"))
        joined = materialize(ahead.join(further, "current_cusip", "left"))
        ahead = joined.select("cusip", F.coalesce("next", "current_cusip").alias("current_cusip"),
                              (F.col("chain_length") + F.coalesce("more", F.lit(0))).cast("int").alias("chain_length"))
        if joined.where(F.col("next").isNotNull()).isEmpty():
            return ahead


def identifier_succession(positions: DataFrame, least_managers: int = LEAST_MANAGERS) -> DataFrame:
    """Every reported cusip with its successor and the one now current for the company (itself if it has none)."""
    links = materialize(successors(positions, least_managers))
    return (
        positions.where("now").select("cusip").distinct().join(links, "cusip", "left").join(chain_ends(links), "cusip", "left")
        .select("cusip", "successor", F.coalesce("n_managers", F.lit(0)).cast("bigint").alias("n_managers"),
                F.coalesce("current_cusip", "cusip").alias("current_cusip"), F.coalesce("chain_length", F.lit(0)).alias("chain_length"))
    )


def split_ratios(most: int = MOST_SPLIT) -> list[tuple[int, int]]:
    """Ratios that a split can have, as (new, old) shares: 1:1, 3:2, 2:3, then 2:1, 1:2 up to ``most``."""
    return [(1, 1), (3, 2), (2, 3)] + [ratio for n in range(2, most + 1) for ratio in ((n, 1), (1, n))]


def _fits(new, old):
    """Whether the shares now are ``new`` for ``old`` of those before, up to the fraction of one share."""
    return F.abs(F.col("shares") * old - F.col("previous_shares") * new) < old


def inferred_splits(positions: DataFrame, least_managers: int = LEAST_MANAGERS, most: int = MOST_SPLIT) -> DataFrame:
    """Splits per cusip and pair of report periods: ``split_new`` shares for ``split_old`` ones.

    The ratio that most managers fit counts, ties to the simpler one, if at least ``least_managers`` and more
    than half of those that held the stock in both reports fit it. Unsplit stocks have no row.
    """
    table = F.array(*[F.struct(F.lit(new).cast("bigint").alias("new"), F.lit(old).cast("bigint").alias("old"), F.lit(n).alias("turn"))
                      for n, (new, old) in enumerate(split_ratios(most))])
    held = positions.where(F.col("previous_period").isNotNull() & (F.col("shares") > 0) & (F.col("previous_shares") > 0))
    key = ["cusip", "previous_period", "periodofreport"]
    fitting = F.filter(table, lambda r: _fits(r["new"], r["old"]))
    # A row of its own counts each manager, whether any ratio fits or not.
    counts = (
        held.select(*key, F.explode(F.concat(F.array(F.lit(None).cast(RATIO)), fitting)).alias("ratio"))
        .groupBy(*key, "ratio").agg(F.count("*").alias("n"))
    )
    best = counts.groupBy(*key).agg(
        F.max(F.when(F.col("ratio").isNull(), F.col("n"))).alias("n_managers"),
        F.max(F.when(F.col("ratio").isNotNull(), F.struct("n", (-F.col("ratio.turn")).alias("first"), "ratio"))).alias("best"),
    )
    return (
        best.where((F.col("best.n") >= least_managers) & (F.col("best.n") * 2 > F.col("n_managers")) & (F.col("best.first") < 0))
        .select(*key, F.col("best.ratio.new").alias("split_new"), F.col("best.ratio.old").alias("split_old"), F.col("best.n").alias("n_fitting"), "n_managers")
    )


def split_adjusted_changes(positions: DataFrame, splits: DataFrame) -> DataFrame:
    """What every manager bought, sold and kept, with the shares before adjusted by the stock's split."""
    new, old = (F.coalesce(c, F.lit(1)) for c in ("split_new", "split_old"))
    change = (
        F.when(~F.col("before"), "new").when(~F.col("now"), "exit").when(_fits(new, old), "unchanged")
        .when(F.col("shares") * old > F.col("previous_shares") * new, "increase").otherwise("decrease")
    )
    return (
        positions.where(F.col("previous_period").isNotNull()).join(splits, ["cusip", "previous_period", "periodofreport"], "left")
        .select("cik", "periodofreport", "cusip", "previous_period", "previous_shares", "shares", (new / old).alias("split_ratio"), change.alias("change"))
    )
