"""How far a manager ranking can be trusted: luck, persistence and the cost of copying late."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mirrorfolio.operators.ranking import PERIOD_KEY, period_returns, periods_per_year

DRAWS = 2000  # puts an estimated 5th percentile within the 3rd and 7th
FIFTHS = 5


def _resample(draws: int):
    """``mapInPandas`` step: per manager, the mean and Sharpe ratio of ``draws`` resamples of its returns.

    The random numbers follow from the manager's id alone, so reruns, retried tasks and other row
    orders give the same draws. Memory is bounded by one manager's periods times ``draws``.
    """

    def resample(frames: Iterator) -> Iterator:
        import numpy as np
        import pandas as pd

        for frame in frames:
            for cik, returns, per_year in zip(frame["cik"], frame["returns"], frame["per_year"]):
                returns = np.asarray(returns, dtype="float64")
                drawn = returns[np.random.default_rng(list(cik.encode())).integers(0, len(returns), (draws, len(returns)))]
                mean = drawn.mean(axis=1)
                varies = drawn.max(axis=1) > drawn.min(axis=1)  # equal returns can leave a rounding error as deviation
                spread = np.where(varies, drawn.std(axis=1, ddof=1) if len(returns) > 1 else 1.0, 1.0)
                sharpe = pd.array(mean / spread * np.sqrt(per_year), dtype="Float64")
                sharpe[~varies] = pd.NA
                yield pd.DataFrame({"cik": cik, "draw": np.arange(draws), "mean": mean, "sharpe": sharpe})

    return resample


def ranking_uncertainty(returns: DataFrame, performance: DataFrame, leaderboard: DataFrame, draws: int = DRAWS) -> DataFrame:
    """Ranges in which luck could have put each ranked manager's mean return, Sharpe ratio and rank.

    Each draw takes as many holding periods as a manager has, at random with replacement, and ranks
    all managers anew. Reported are the 5th and 95th percentile over the draws, and the share of
    draws that put the manager among the first ten. A draw of equal returns has no Sharpe ratio and
    ranks last. A draw is ranked in one task, which holds one number per manager.
    """
    own = returns.where(F.col("period_return").isNotNull()).groupBy("cik").agg(F.sort_array(F.collect_list("period_return")).alias("returns"))
    ranked = leaderboard.select("cik", "rank", F.col("annualized_sharpe_zero_rf").alias("sharpe"))
    pools = own.join(ranked, "cik", "left_semi").join(performance.select("cik", periods_per_year().alias("per_year")), "cik")
    drawn = pools.mapInPandas(_resample(draws), "cik string, draw int, mean double, sharpe double")
    order = Window.partitionBy("draw").orderBy(F.desc_nulls_last("sharpe"), "cik")
    ranges = drawn.withColumn("rank", F.row_number().over(order).cast("bigint")).groupBy("cik").agg(
        *[F.percentile_approx(c, p, 10 * draws).alias(f"{c}_{end}") for c in ("mean", "sharpe", "rank") for end, p in (("low", 0.05), ("high", 0.95))],
        F.avg((F.col("rank") <= 10).cast("double")).alias("top10_share"),
    )
    return ranked.join(ranges, "cik").select("cik", "rank", "sharpe", "mean_low", "mean_high", "sharpe_low", "sharpe_high", "rank_low", "rank_high", "top10_share")


def rank_persistence(returns: DataFrame, min_periods: int = 2) -> DataFrame:
    """How managers move between performance fifths from one calendar year to the next.

    A year's return compounds the holding periods that start in it, for managers with at least
    ``min_periods`` of them. ``next_fifth`` 0 collects the managers that do not count in the next
    year; years followed by a year without any counting manager are left out. A year is ordered in
    one task, which holds one row per manager.
    """
    yearly = (
        returns.where(F.col("period_return").isNotNull()).groupBy("cik", F.year("holding_period_start").alias("year"))
        .agg(F.count(F.lit(1)).alias("n"), (F.product(1 + F.col("period_return")) - 1).alias("ret"))
        .where(F.col("n") >= min_periods)
    )
    place = F.row_number().over(Window.partitionBy("year").orderBy(F.round("ret", 12).desc(), "cik"))
    fifth = F.ceil(FIFTHS * place / F.count(F.lit(1)).over(Window.partitionBy("year"))).cast("int")
    placed = yearly.select("cik", "year", "ret", fifth.alias("fifth"))
    following = placed.select("cik", (F.col("year") - 1).alias("year"), F.col("ret").alias("next_ret"), F.col("fifth").alias("next_fifth"))
    return (
        placed.join(following, ["cik", "year"], "left").join(following.select("year").distinct(), "year", "left_semi")
        .groupBy("year", "fifth", F.coalesce("next_fifth", F.lit(0)).alias("next_fifth"))
        .agg(F.count(F.lit(1)).alias("n_managers"), F.avg("ret").alias("mean_return"), F.avg("next_ret").alias("mean_next_return"))
    )


def own_and_copied_returns(returns: DataFrame, positions: DataFrame, adjusted: DataFrame) -> DataFrame:
    """Each disclosed portfolio's return from its period end to the next one's, beside that of its copy.

    The copy trades only after the reports are filed (``returns``). Portfolios without a later period
    end after them, or without a price on either side, are left out.
    """
    by_start = Window.partitionBy("cik").orderBy("holding_period_start", "source_filing_date", "source_periodofreport")
    copied = returns.select(*PERIOD_KEY, F.col("holding_period_start").alias("copied_from"), F.col("period_return").alias("copied_return"),
                            F.lead("source_periodofreport").over(by_start).alias("next_period"))
    copied = copied.where(F.col("next_period") > F.col("source_periodofreport"))
    disclosed = copied.select(
        *PERIOD_KEY, F.col("source_periodofreport").alias("holding_period_start"), F.col("next_period").alias("holding_period_end"),
        F.lit("next_report").alias("holding_period_end_source"), F.lit(False).alias("is_terminal_period"))
    own = period_returns(disclosed, positions, adjusted).select(*PERIOD_KEY, F.col("period_return").alias("own_return"))
    return copied.join(own, PERIOD_KEY).where(F.col("own_return").isNotNull() & F.col("copied_return").isNotNull())


def disclosure_delay_cost(compared: DataFrame) -> DataFrame:
    """What copying each manager lost against the manager's own portfolio, from ``own_and_copied_returns``."""
    total = lambda c: F.product(1 + F.col(c)) - 1
    return compared.groupBy("cik").agg(
        F.count(F.lit(1)).alias("n_periods"), total("own_return").alias("own_return"), total("copied_return").alias("copied_return"),
        (total("own_return") - total("copied_return")).alias("delay_cost"),
        F.avg(F.datediff("copied_from", "source_periodofreport")).alias("mean_delay_days"),
    )
