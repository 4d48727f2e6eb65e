"""Benchmark comparison, performance metrics and holdings reports of strategy runs.

All series are per scenario and keyed by date, so every window is partitioned by scenario (and
series) and bounded by the number of days in a run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mirrorfolio.functions.columns import safe_divide, strip_ws
from mirrorfolio.operators.fundamentals import FUNDAMENTAL_COLUMNS

RISK_FREE_RATE = 0.0375
TRADING_DAYS = 252
EXPOSURE_DAYS = 252  # days of one rolling regression
METRICS = ["sharpe", "sortino", "cagr", "max_drawdown", "starting_capital", "ending_capital", "profit_to_drawdown"]


def benchmark_returns(scenarios: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark daily and compounded returns within each scenario's range, and its capital's value.

    Each scenario's range is generated day by day and equi-joined to the benchmark (one bar per
    day), which avoids a range join.
    """
    days = scenarios.select("scenario_id", "initial_capital",
                            F.explode(F.sequence("start_date", "end_date")).alias("date"))
    prices = benchmark.select("date", "adj_close")
    by_day = Window.partitionBy("scenario_id").orderBy("date")
    whole = by_day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    cum = F.try_divide(F.col("adj_close"), F.first("adj_close").over(whole)) - 1
    return days.join(prices, "date").select(
        "scenario_id", "date",
        F.coalesce(F.try_divide(F.col("adj_close"), F.lag("adj_close").over(by_day)) - 1, F.lit(0.0)).alias("spy_daily_return"),
        cum.alias("spy_cum_return"),
        (F.col("initial_capital") * (1 + cum)).alias("spy_portfolio_value"),
    )


def compare_to_benchmark(strategy: DataFrame, bench_returns: DataFrame) -> DataFrame:
    """The strategy's daily value and returns beside the benchmark's on the same dates."""
    return strategy.select("scenario_id", "date", "portfolio_value", "daily_return", "cum_return", "quarter_return") \
        .join(bench_returns, ["scenario_id", "date"], "left")


def rebase_benchmark(strategy: DataFrame, benchmark: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Benchmark value rebased to the capital on the strategy's first day with a benchmark price."""
    prices = benchmark.groupBy("date").agg(F.first("adj_close").alias("benchmark_price"))
    by_day = Window.partitionBy("scenario_id").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    anchor = F.first("benchmark_price", ignorenulls=True).over(by_day)
    return (
        strategy.select("scenario_id", "date").distinct().join(prices, "date", "left")
        .join(scenarios.select("scenario_id", "initial_capital"), "scenario_id")
        .select("scenario_id", "date", "benchmark_price",
                F.try_divide(F.col("initial_capital") * F.col("benchmark_price"), anchor).alias("benchmark_value"))
    )


def rolling_market_exposure(compared: DataFrame, days: int = EXPOSURE_DAYS, risk_free: float = RISK_FREE_RATE) -> DataFrame:
    """How strongly each strategy followed the benchmark over the last ``days`` days, for every day.

    Regresses the strategy's daily excess returns on the benchmark's; alpha is a year's. Only days with
    both returns count, and the first windows end once ``days`` of them exist. A series whose returns
    differ by no more than rounding does not vary: beta, alpha or fit are then null.

    The windows cost far more than their few rows suggest, so the scenarios are dealt out to all cores
    instead of being packed into tasks by size.
    """
    compared = compared.repartition(compared.sparkSession.sparkContext.defaultParallelism, "scenario_id")
    by_day = Window.partitionBy("scenario_id").orderBy("date")
    excess = lambda c: safe_divide(c, F.lag(c).over(by_day)) - 1 - risk_free / TRADING_DAYS
    counting = compared.select("scenario_id", "date", excess("portfolio_value").alias("r"), excess("spy_portfolio_value").alias("s")) \
        .where(F.col("r").isNotNull() & F.col("s").isNotNull())
    w = by_day.rowsBetween(1 - days, 0)
    varies = lambda c: F.max(c).over(w) - F.min(c).over(w) > 1e-12
    together, var_r, var_s = F.covar_samp("r", "s").over(w), F.var_samp("r").over(w), F.var_samp("s").over(w)
    beta = F.when(varies("s"), safe_divide(together, var_s))
    windows = counting.select(
        "scenario_id", "date", F.min("date").over(w).alias("window_start"), F.count(F.lit(1)).over(w).alias("n"), beta.alias("beta"),
        F.avg("r").over(w).alias("mean_r"), F.avg("s").over(w).alias("mean_s"),
        F.when(varies("r") & varies("s"), safe_divide(together * together, var_r * var_s)).alias("r_squared"))
    alpha = (F.col("mean_r") - F.col("beta") * F.col("mean_s")) * TRADING_DAYS
    return windows.where(F.col("n") == days).select("scenario_id", "date", "window_start", "beta", alpha.alias("alpha"), "r_squared")


def _log_ratio(c, base):
    return F.when((c > 0) & (base > 0), F.log(c / base))


def cumulative_log_returns(strategy: DataFrame, rebased: DataFrame) -> DataFrame:
    """Running log return of the strategy and the rebased benchmark (zero on the first day)."""
    whole = Window.partitionBy("scenario_id").orderBy("date", "quarter").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    joined = strategy.select("scenario_id", "date", "quarter", "portfolio_value").join(
        rebased.select("scenario_id", "date", "benchmark_value"), ["scenario_id", "date"], "left")
    return joined.select(
        "scenario_id", "date",
        _log_ratio(F.col("portfolio_value"), F.first("portfolio_value").over(whole)).alias("portfolio_log"),
        _log_ratio(F.col("benchmark_value"), F.first("benchmark_value", ignorenulls=True).over(whole)).alias("benchmark_log"),
    )


def value_series(strategy: DataFrame, rebased: DataFrame) -> DataFrame:
    """The two value series of each scenario in long form: portfolio and rebased benchmark (non-null).

    ``_seq`` orders rows of one date (the strategy's quarter; overlapping quarters repeat a date).
    """
    portfolio = strategy.select("scenario_id", F.lit("portfolio").alias("series"), "date",
                                F.col("portfolio_value").alias("value"), F.col("quarter").alias("_seq"))
    bench = rebased.where(F.col("benchmark_value").isNotNull()).select(
        "scenario_id", F.lit("benchmark").alias("series"), "date", F.col("benchmark_value").alias("value"),
        F.lit(None).cast("date").alias("_seq"))
    return portfolio.unionByName(bench)


def drawdown_from_values(strategy: DataFrame, rebased: DataFrame) -> DataFrame:
    """Daily drawdown of each series from its running peak, and the series' maximum drawdown."""
    running = Window.partitionBy("scenario_id", "series").orderBy("date", "_seq").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("scenario_id", "series")
    return (
        value_series(strategy, rebased)
        .withColumn("drawdown", F.try_divide(F.col("value"), F.max("value").over(running)) - 1)
        .withColumn("max_drawdown", F.min("drawdown").over(whole))
        .drop("_seq")
    )


def flag_reporting_dates(strategy: DataFrame) -> DataFrame:
    """Trade days, and period ends: first and last day and the last observed day of a quarter-end month."""
    by_day = Window.partitionBy("scenario_id").orderBy("date", "quarter")
    nxt = F.lead("date").over(by_day)
    prev = F.lag("date").over(by_day)
    quarter_end_month = F.month("date").isin(3, 6, 9, 12)
    month_changes = nxt.isNull() | (F.trunc(nxt, "month") != F.trunc("date", "month"))
    return strategy.select(
        "scenario_id", "date",
        F.coalesce(F.col("date") == F.col("trade_date"), F.lit(False)).alias("is_trade_day"),
        (prev.isNull() | nxt.isNull() | (quarter_end_month & month_changes)).alias("is_period_end"),
    )


def performance_scorecard(strategy: DataFrame, rebased: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Sharpe, Sortino, CAGR, drawdown, starting and ending capital and profit-to-drawdown per series.

    Returns are day-over-day changes of the value series without the first day; the risk-free
    rate is 3.75% a year over 252 trading days; years are the run's distinct quarters / 4.
    """
    rf = RISK_FREE_RATE / TRADING_DAYS
    by_day = Window.partitionBy("scenario_id", "series").orderBy("date", "_seq")
    running = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    quarters = strategy.groupBy("scenario_id").agg(F.countDistinct("quarter").alias("_quarters"))
    s = scenarios.select("scenario_id", "initial_capital", "cost_rate")
    daily = (
        value_series(strategy, rebased)
        .withColumn("r", F.try_divide(F.col("value"), F.lag("value").over(by_day)) - 1)
        .withColumn("_dd", F.try_divide(F.col("value"), F.max("value").over(running)) - 1)
    )
    r = F.col("r")
    stats = daily.groupBy("scenario_id", "series").agg(
        F.count(F.lit(1)).alias("_n"),
        F.max_by("value", F.struct("date", "_seq")).alias("ending_capital"),
        F.min("_dd").alias("_mdd"),
        F.count(r).alias("_nr"),
        F.avg(r).alias("_mean"),
        F.stddev_samp(r).alias("_std"),
        F.avg(F.when(r < rf, F.pow(r - rf, 2))).alias("_down_sq"),
    ).where(F.col("_n") >= 2)
    starting = F.when(F.col("series") == "portfolio", F.col("initial_capital") * (1 - F.col("cost_rate"))).otherwise(F.col("initial_capital"))
    years = F.when(F.col("_quarters") > 0, F.col("_quarters") / 4.0).otherwise(F.greatest(F.col("_n") / 252.0, F.lit(1e-6)))
    cagr = (F.pow(F.try_divide(F.col("ending_capital"), F.col("starting_capital")), 1 / F.greatest(F.col("_years"), F.lit(1e-6))) - 1) * 100
    excess = F.col("_mean") - rf
    root = F.sqrt(F.lit(float(TRADING_DAYS)))
    moving = F.col("_std").isNull() | (F.col("_std") != 0)
    down = F.sqrt(F.col("_down_sq"))
    sharpe = F.when(moving, excess / F.col("_std") * root).otherwise(0.0)
    sortino = F.when(down > 0, excess / down * root).otherwise(0.0)
    mdd = F.col("_mdd") * 100
    return (
        stats.join(quarters, "scenario_id", "left").join(s, "scenario_id")
        .withColumn("starting_capital", starting)
        .withColumn("_years", years)
        .select(
            "scenario_id", "series", sharpe.alias("sharpe"), sortino.alias("sortino"), cagr.alias("cagr"),
            mdd.alias("max_drawdown"), "starting_capital", "ending_capital",
            F.when(mdd != 0, F.try_divide(cagr, F.abs(mdd))).alias("profit_to_drawdown"),
        )
    )


def scorecard_vs_benchmark(scorecard: DataFrame) -> DataFrame:
    """Each metric of the strategy beside the benchmark's, with higher, lower or equal."""
    long = scorecard.unpivot(["scenario_id", "series"], METRICS, "metric", "v")
    wide = long.groupBy("scenario_id", "metric").agg(
        F.max(F.when(F.col("series") == "portfolio", F.col("v"))).alias("portfolio"),
        F.max(F.when(F.col("series") == "benchmark", F.col("v"))).alias("benchmark"),
        F.count_if(F.col("series") == "portfolio").alias("_p"),
        F.count_if(F.col("series") == "benchmark").alias("_b"),
    ).where((F.col("_p") > 0) & (F.col("_b") > 0))
    cmp = (F.when(F.col("portfolio").isNull() | F.col("benchmark").isNull(), F.lit(None))
           .when(F.col("portfolio") > F.col("benchmark"), "higher")
           .when(F.col("portfolio") < F.col("benchmark"), "lower").otherwise("equal"))
    return wide.select("scenario_id", "metric", "portfolio", "benchmark", cmp.alias("comparison"))


def holdings_at_date(strategy: DataFrame, scenarios: DataFrame, picks: DataFrame, top_n: int = 10) -> DataFrame:
    """The numbered holdings of each scenario on a chosen day.

    The day is the latest trade day of the run; failing that, the latest row of the quarter equal
    to the end date, else the latest row. ``position`` is the place in the alphabetical pick list,
    ``rank`` the name's weight rank among the quarter's picks.
    """
    priority = (F.when(F.col("date") == F.col("trade_date"), 2)
                .when(F.col("quarter") == F.col("end_date"), 1).otherwise(0))
    row = F.struct("date", "quarter", "trade_date", "tickers", "portfolio_value", "transaction_cost")
    chosen = (
        strategy.join(scenarios.select("scenario_id", "end_date"), "scenario_id")
        .groupBy("scenario_id").agg(F.max_by(row, F.struct(priority.alias("p"), F.col("date"), F.col("quarter"))).alias("_row"))
    )
    listed = chosen.select(
        "scenario_id",
        F.posexplode(F.slice("_row.tickers", 1, top_n)).alias("_pos", "ticker"),
        F.col("_row.trade_date").alias("trade_date"), F.col("_row.quarter").alias("quarter"),
        F.col("_row.portfolio_value").alias("portfolio_value"),
        F.col("_row.transaction_cost").alias("transaction_cost"),
    )
    ranks = picks.select("scenario_id", F.col("periodofreport").alias("quarter"), "ticker", "rank")
    return listed.join(ranks, ["scenario_id", "quarter", "ticker"], "left").select(
        "scenario_id", (F.col("_pos") + 1).cast("int").alias("position"), "ticker", "rank",
        "trade_date", "quarter", "portfolio_value", "transaction_cost")


FACT_SHEET_FIELDS = ["exchange_country", "previous_close", "open", "bid", "ask", "day_low", "day_high",
                     "fifty_two_week_low", "fifty_two_week_high", "volume", "avg_volume", "market_cap", "beta",
                     "pe_ratio", "eps", "earnings_date", "forward_dividend_yield", "ex_dividend_date",
                     "one_year_target_est"]


def holding_fact_sheet(holdings: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Each listed holding with nineteen snapshot fields (matched on stripped, upper-cased ticker)."""
    key = F.upper(strip_ws("ticker"))
    per_key = snapshot.groupBy(key.alias("_key")).agg(
        F.min_by(F.struct(*FACT_SHEET_FIELDS), "ticker").alias("_s"))
    return holdings.join(per_key, key == per_key["_key"], "left").select(
        "scenario_id", "position", "ticker", *[F.col(f"_s.{c}").alias(c) for c in FACT_SHEET_FIELDS])


def fact_sheet_report(sheet: DataFrame) -> DataFrame:
    """Every fact-sheet field as display text (prices and ratios with two decimals, sizes with
    T/B/M/K, yields as percent, epoch seconds as dates, N/A for missing values)."""
    from mirrorfolio.functions import display as d

    kinds = {
        "exchange_country": d.plain_text,
        "volume": d.volume_text, "avg_volume": d.volume_text,
        "market_cap": d.market_cap_text,
        "forward_dividend_yield": d.percent_text,
        "earnings_date": d.epoch_date_text, "ex_dividend_date": d.epoch_date_text,
    }
    return sheet.select("scenario_id", "position", "ticker",
                        *[kinds.get(c, d.two_decimals)(c).alias(c) for c in FACT_SHEET_FIELDS])
