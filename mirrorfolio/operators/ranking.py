"""Manager ranking: replay each manager's disclosed portfolios as copy-trades and score them.

Each filing becomes a holding period that starts on the trading day after it was filed and ends
when the manager's next filing takes over. A period's return is the weighted return of its
positions between the adjusted opens at both ends, found with a forward as-of join. Returns are
then compounded and annualised per manager and ranked by their Sharpe ratio.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mirrorfolio.functions.columns import normalize_ticker, safe_divide, strip_ws
from mirrorfolio.operators.temporal import asof_forward, calendar_lookup

FIRST_RANKING_YEAR = 2013
BACKTEST_END = dt.date(2026, 3, 31)
MIN_COVERAGE = 0.80  # priced share of a holding period, for rankings that leave out the rest
MIN_VALID_PERIODS = 4
MIN_PRICED_WEIGHT = 0.80
FILING_KEY = ["cik", "periodofreport", "filing_date"]
PERIOD_KEY = ["cik", "source_periodofreport", "source_filing_date", "filingmanager_name"]


def _standard_universe(screened: DataFrame) -> DataFrame:
    """Screened holdings conformed and filtered, before the exchange test."""
    keep = (
        F.upper("submissiontype").isin("13F-HR", "13F-HR/A")
        & (F.upper(strip_ws("security_type")) == "COMMON STOCK")
        & F.col("cik").isNotNull() & F.col("periodofreport").isNotNull()
        & F.col("filing_date").isNotNull() & F.col("value").isNotNull()
        & (F.col("value") > 0)
        & (F.year("periodofreport") >= FIRST_RANKING_YEAR)
    )
    return screened.where(keep).select(
        "cik",
        F.coalesce("filingmanager_name", "cik").alias("filingmanager_name"),
        "periodofreport", "filing_date", "cusip",
        normalize_ticker("ticker").alias("ticker_bt"),
        "value", "exch_code",
    )


def _is_us(c: str = "exch_code"):
    return F.coalesce(F.upper(strip_ws(c)) == "US", F.lit(False))


def ranking_universe(screened: DataFrame) -> DataFrame:
    """US common-stock lines used to rank managers, with a price-ready ticker (null tickers stay)."""
    return _standard_universe(screened).where(_is_us())


def universe_diagnostics(screened: DataFrame) -> DataFrame:
    """One row: rows, tickers and value before the exchange test, the same on US listings, and US shares."""
    us = _is_us()
    rows = F.count(F.lit(1))
    total = F.sum("value").cast("double")
    us_rows = F.count_if(us)
    us_total = F.sum(F.when(us, F.col("value"))).cast("double")
    return _standard_universe(screened).agg(
        rows.alias("rows_after_standard_filters"),
        F.countDistinct("ticker_bt").alias("unique_tickers_after_standard_filters"),
        total.alias("total_value_after_standard_filters"),
        us_rows.alias("rows_us_exchange"),
        F.countDistinct(F.when(us, F.col("ticker_bt"))).alias("unique_us_tickers"),
        F.coalesce(us_total, F.lit(0.0)).alias("total_us_value"),
        safe_divide(us_rows.cast("double"), rows).alias("us_row_share"),
        F.when(total > 0, F.coalesce(us_total, F.lit(0.0)) / total).alias("us_value_share"),
    )


def submission_type_counts(screened: DataFrame, top: int = 20) -> DataFrame:
    """The most frequent upper-cased submission types (null is its own group)."""
    return (
        screened.groupBy(F.upper("submissiontype").alias("submissiontype"))
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc_nulls_last("submissiontype"))
        .limit(top)
    )


def filing_positions(universe: DataFrame) -> DataFrame:
    """Per filing and ticker: summed value and its weight in the filing's full US common-stock total."""
    totals = universe.groupBy(*FILING_KEY).agg(F.sum("value").alias("us_common_stock_value_total"))
    positions = (
        universe.where(F.col("ticker_bt").isNotNull())
        .groupBy(*FILING_KEY, "filingmanager_name", "ticker_bt")
        .agg(F.sum("value").alias("value"))
    )
    return positions.join(totals, FILING_KEY).select(
        "cik", "filingmanager_name", "periodofreport", "filing_date", "ticker_bt", "value",
        "us_common_stock_value_total",
        safe_divide(F.col("value").cast("double"), "us_common_stock_value_total").alias("weight"),
    )


def period_starts(positions: DataFrame, calendar: DataFrame) -> DataFrame:
    """The trading day after each filing, on which it can be copied first, and that of the manager's next one."""
    candidates = positions.groupBy(*FILING_KEY, "filingmanager_name").agg(
        F.countDistinct("ticker_bt").alias("n_names"))
    lookup = calendar_lookup(calendar, candidates.select(F.col("filing_date").alias("date")))
    by_index = calendar.select(F.col("day_index").alias("strict_after_index"), F.col("date").alias("holding_period_start"))
    starts = (
        candidates.join(F.broadcast(lookup.select(F.col("date").alias("filing_date"), "strict_after_index")), "filing_date")
        .join(F.broadcast(by_index), "strict_after_index")
    )
    w = Window.partitionBy("cik").orderBy("filing_date", "periodofreport", "filingmanager_name")
    return starts.select(
        "cik", "filingmanager_name",
        F.col("periodofreport").alias("source_periodofreport"),
        F.col("filing_date").alias("source_filing_date"),
        "holding_period_start", F.lead("holding_period_start").over(w).alias("next_start"), "n_names",
    )


def holding_periods(positions: DataFrame, calendar: DataFrame, end_date: dt.date = BACKTEST_END) -> DataFrame:
    """Copy-trading periods per manager: from the trading day after a filing to the next such day.

    The last period ends on the last trading day on or before ``end_date``. Periods that end on or
    before their start are dropped afterwards, without recomputing their neighbours.
    """
    last_day = calendar.where(F.col("date") <= F.lit(end_date)).agg(F.max("date")).scalar()
    nxt = F.col("next_start")
    return (
        period_starts(positions, calendar).select(
            "cik", "filingmanager_name", "source_periodofreport", "source_filing_date", "holding_period_start",
            F.coalesce(nxt, last_day).alias("holding_period_end"),
            nxt.isNull().alias("is_terminal_period"),
            F.when(nxt.isNull(), "backtest_end_date").otherwise("next_rebalance_date").alias("holding_period_end_source"),
            "n_names",
        )
        .where(F.col("holding_period_end") > F.col("holding_period_start"))
    )


def price_asof_forward(positions: DataFrame, adjusted: DataFrame) -> DataFrame:
    """For each held ticker and report period, the first valid bar on or after the period end."""
    probes = positions.select("ticker_bt", F.col("periodofreport").alias("probe_date"))
    bars = adjusted.withColumnsRenamed({"ticker": "ticker_bt", "date": "bar_date"})
    return asof_forward(probes, bars, "ticker_bt", "probe_date", "bar_date", ["adj_open", "adj_close"])


def name_returns(periods: DataFrame, positions: DataFrame, adjusted: DataFrame) -> DataFrame:
    """Return ``ret`` of each position of each holding period between the adjusted opens at both ends.

    A name is ``priced`` when both ends have a bar (valid bars have positive prices); ``known_on`` is
    the day of the later one.
    """
    held = positions.select(
        "cik", "filingmanager_name",
        F.col("periodofreport").alias("source_periodofreport"),
        F.col("filing_date").alias("source_filing_date"),
        "ticker_bt", "weight",
    ).join(periods.select(*PERIOD_KEY, "holding_period_start", "holding_period_end"), PERIOD_KEY)
    probes = held.select("ticker_bt", F.col("holding_period_start").alias("probe_date")).unionByName(
        held.select("ticker_bt", F.col("holding_period_end").alias("probe_date")))
    bars = adjusted.withColumnsRenamed({"ticker": "ticker_bt", "date": "bar_date"})
    quotes = asof_forward(probes, bars, "ticker_bt", "probe_date", "bar_date", ["adj_open", "adj_close", "open"])
    entry = quotes.select("ticker_bt", F.col("probe_date").alias("holding_period_start"),
                          F.col("adj_open").alias("entry"), F.col("open").alias("entry_open"), F.col("bar_date").alias("entry_date"))
    exit_ = quotes.select("ticker_bt", F.col("probe_date").alias("holding_period_end"), F.col("adj_open").alias("exit"),
                          F.col("bar_date").alias("exit_date"))
    priced = (F.col("entry") > 0) & (F.col("exit") > 0) & (F.col("entry_open") > 0)
    return (
        held.join(entry, ["ticker_bt", "holding_period_start"], "left").join(exit_, ["ticker_bt", "holding_period_end"], "left")
        .select(*PERIOD_KEY, "holding_period_end", "ticker_bt", "weight", F.coalesce(priced, F.lit(False)).alias("priced"),
                (F.try_divide(F.col("exit"), F.col("entry")) - 1).alias("ret"), F.greatest("entry_date", "exit_date").alias("known_on"))
    )


def period_returns(periods: DataFrame, positions: DataFrame, adjusted: DataFrame, cash_mode: bool = False) -> DataFrame:
    """Weighted return of each holding period's positions between the adjusted opens at both ends.

    By default the weight of names without prices is renormalised away; ``cash_mode`` holds it as
    cash instead.
    """
    priced = F.col("priced")
    sums = name_returns(periods, positions, adjusted).groupBy(*PERIOD_KEY).agg(
        F.count(F.lit(1)).alias("n_candidate_names"),
        F.count_if(priced).alias("n_priced_names"),
        F.coalesce(F.sum(F.when(priced, F.col("weight"))), F.lit(0.0)).alias("priced_weight"),
        F.sum(F.when(priced, F.col("weight") * F.col("ret"))).alias("_wr"),
    )
    value = F.col("_wr") if cash_mode else safe_divide("_wr", "priced_weight")
    return periods.join(sums, PERIOD_KEY, "left").select(
        "cik", "filingmanager_name", "holding_period_start", "holding_period_end", "holding_period_end_source",
        "source_periodofreport", "source_filing_date", "is_terminal_period",
        F.coalesce("n_candidate_names", F.lit(0)).alias("n_candidate_names"),
        F.coalesce("n_priced_names", F.lit(0)).alias("n_priced_names"),
        F.coalesce("priced_weight", F.lit(0.0)).alias("priced_weight"),
        F.when(F.col("n_priced_names") > 0, value).alias("period_return"),
    )


def priced_coverage(returns: DataFrame, min_coverage: float = MIN_PRICED_WEIGHT) -> DataFrame:
    """Each holding period with the share of names priced and whether its priced weight passes."""
    return returns.select(
        "cik", "source_periodofreport", "source_filing_date", "filingmanager_name",
        "n_candidate_names", "n_priced_names", "priced_weight",
        safe_divide(F.col("n_priced_names").cast("double"), "n_candidate_names").alias("coverage_names"),
        F.coalesce(F.col("priced_weight") >= min_coverage, F.lit(False)).alias("passes"),
    )


def drawdown_from_returns(returns: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """Compounded wealth per manager and period and its drawdown from the running peak.

    The peak starts at the first wealth, not at 1, so a first-period loss alone is no drawdown.
    Columns named in ``within`` split the input.
    """
    running = (Window.partitionBy(*within, "cik").orderBy("holding_period_start", "source_periodofreport")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    valid = returns.where(F.col("period_return").isNotNull())
    wealth = F.product(1 + F.col("period_return")).over(running)
    return (
        valid.select(*within, "cik", "holding_period_start", "source_periodofreport", "period_return", wealth.alias("wealth"))
        .withColumn("peak", F.max("wealth").over(running))
        .withColumn("drawdown", F.try_divide(F.col("wealth"), F.col("peak")) - 1)
    )


def periods_per_year():
    """Holding periods a year, from the columns of ``manager_performance``."""
    return F.col("n_periods") / F.greatest(F.datediff("end_date", "start_date") / 365.25, F.lit(1e-9))


def manager_performance(returns: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """Compounded, annualised and risk-adjusted performance of each manager's period returns.

    Columns named in ``within`` split the input into rankings of their own.
    """
    manager = [*within, "cik"]
    r = F.col("period_return")
    stats = returns.groupBy(*manager).agg(
        F.min_by("filingmanager_name", F.struct("holding_period_start", "source_periodofreport")).alias("filingmanager_name"),
        F.count(r).alias("n_periods"),
        F.min("holding_period_start").alias("start_date"),
        F.max("holding_period_end").alias("end_date"),
        F.max("source_periodofreport").alias("last_periodofreport"),
        F.max("source_filing_date").alias("last_filing_date"),
        (F.product(1 + r) - 1).alias("cumulative_return"),
        F.avg(r).alias("mean_period_return"),
        F.stddev_samp(r).alias("std_period_return"),
        F.avg("priced_weight").alias("avg_priced_weight"),
        F.avg((r > 0).cast("double")).alias("positive_period_rate"),
    ).where(F.col("n_periods") > 0)
    drawdowns = drawdown_from_returns(returns, within).groupBy(*manager).agg(F.min("drawdown").alias("max_drawdown"))
    years = F.greatest(F.datediff("end_date", "start_date") / 365.25, F.lit(1e-9))
    ppy = periods_per_year()
    cagr = F.when(F.col("cumulative_return") > -1, F.pow(1 + F.col("cumulative_return"), 1 / F.col("_years")) - 1).otherwise(-1.0)
    std = F.col("std_period_return")
    return (
        stats.join(drawdowns, manager, "left")
        .withColumn("_years", years)
        .withColumn("CAGR", cagr)
        .select(
            *manager, "filingmanager_name", "n_periods", "start_date", "end_date", "last_periodofreport",
            "last_filing_date", "cumulative_return", "CAGR", "mean_period_return", "std_period_return",
            "avg_priced_weight",
            (std * F.sqrt(ppy)).alias("annualized_volatility"),
            F.when(std > 0, F.col("mean_period_return") / std * F.sqrt(ppy)).alias("annualized_sharpe_zero_rf"),
            "max_drawdown",
            F.when(F.col("max_drawdown") < 0, F.col("CAGR") / F.abs("max_drawdown")).alias("calmar_ratio"),
            "positive_period_rate",
        )
    )


LEADERBOARD_COLUMNS = ["rank", "cik", "filingmanager_name", "n_periods", "CAGR", "cumulative_return",
                       "annualized_sharpe_zero_rf", "max_drawdown", "calmar_ratio", "positive_period_rate"]


def manager_leaderboard(performance: DataFrame, min_periods: int = MIN_VALID_PERIODS, within: tuple[str, ...] = ()) -> DataFrame:
    """Managers with enough valid periods ranked by Sharpe, then CAGR, then cumulative return.

    One row per manager, so the ordered window is bounded by the number of filing institutions.
    """
    order = Window.partitionBy(*within).orderBy(F.desc_nulls_last("annualized_sharpe_zero_rf"), F.desc_nulls_last("CAGR"),
                           F.desc_nulls_last("cumulative_return"), F.asc("cik"))
    return (
        performance.where(F.col("n_periods") >= min_periods)
        .withColumn("rank", F.row_number().over(order).cast("bigint"))
        .select(*within, *LEADERBOARD_COLUMNS)
    )


def coverage_filtered_ranking(returns: DataFrame, unfiltered: DataFrame, filtered: DataFrame, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """Each ranked manager's place with and without its thinly priced periods.

    ``filtered`` is the leaderboard over the periods priced to ``min_coverage`` at least; a manager
    that no longer qualifies there has no second rank.
    """
    left_out = returns.groupBy("cik").agg(F.count_if(F.col("priced_weight") < min_coverage).alias("n_left_out"))
    covered = filtered.select("cik", F.col("rank").alias("rank_covered"), F.col("annualized_sharpe_zero_rf").alias("sharpe_covered"))
    return unfiltered.join(covered, "cik", "left").join(left_out, "cik").select(
        "cik", F.col("rank").alias("rank_all"), "rank_covered", F.col("annualized_sharpe_zero_rf").alias("sharpe_all"), "sharpe_covered", "n_left_out")
