"""How much money a strategy can carry before its trades move the market."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mirrorfolio.functions.columns import positive
from mirrorfolio.operators.temporal import asof_backward

PARTICIPATION = 0.10  # share of a stock's daily trading that one rebalance may take
VOLUME_DAYS = 20
SMALLEST_TRADE = 1e-9  # what is left of a weight that did not change


def daily_traded_value(history: DataFrame, days: int = VOLUME_DAYS) -> DataFrame:
    """Per ticker and bar, the mean of price times volume over its last ``days`` usable bars, this one included."""
    latest = Window.partitionBy("ticker").orderBy("date").rowsBetween(1 - days, 0)
    return history.where(positive("close") & (F.col("volume") >= 0)).select(
        "ticker", "date", F.avg(F.col("close") * F.col("volume")).over(latest).alias("daily_value"))


def strategy_capacity(ledger: DataFrame, trades: DataFrame, history: DataFrame, participation: float = PARTICIPATION) -> DataFrame:
    """The capital at which a rebalance would take ``participation`` of a stock's daily trading.

    One row per rebalance in ``ledger``. The stock that sets the limit is the ``bottleneck`` (the first
    by ticker among equals). Names without any bar ahead of the trade date set no limit; where no name
    sets one, ``capacity``, ``bottleneck`` and ``fits`` are null.
    """
    rebalance = ["scenario_id", "quarter"]
    traded = trades.where(F.col("trade") > SMALLEST_TRADE).join(ledger.select(*rebalance, F.date_sub("trade_date", 1).alias("eve")), rebalance)
    bars = history.join(traded.select("ticker").distinct(), "ticker", "left_semi")
    volume = asof_backward(traded, daily_traded_value(bars), "ticker", "eve", "date", "daily_value")
    limit = F.struct((participation * F.col("daily_value") / F.col("trade")).alias("capacity"), "ticker")
    limits = traded.join(volume, ["ticker", "eve"], "left").groupBy(*rebalance).agg(
        F.min(F.when(F.col("daily_value").isNotNull(), limit)).alias("least"),
        F.count(F.lit(1)).alias("n_trades"), F.count_if(F.col("daily_value").isNull()).alias("n_without_volume"))
    return ledger.join(limits, rebalance, "left").select(
        *rebalance, F.col("least.capacity").alias("capacity"), F.col("least.ticker").alias("bottleneck"),
        F.coalesce("n_trades", F.lit(0)).alias("n_trades"), F.coalesce("n_without_volume", F.lit(0)).alias("n_without_volume"),
        (F.col("capital_before") <= F.col("least.capacity")).alias("fits"))
