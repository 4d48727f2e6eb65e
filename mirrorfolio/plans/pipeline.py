"""The stage graph of the whole pipeline over one folder of landed tables.

``Pipeline`` builds each stage lazily from the stages it depends on, once per instance. Stages
that several later branches read (clean holdings, the security map, mapped holdings, price
history, ...) are cut from their lineage with a reliable checkpoint, so a long job neither
recomputes them per branch nor drags an ever-growing plan through the optimizer. Every query
function in ``mirrorfolio.plans`` is a thin view on one stage of this graph.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from mirrorfolio.operators import (
    cohorts, consensus, coverage, eligibility, filings, full_universe, fundamentals, known_reports, ownership, performance,
    portfolio, prices, ranking, securities, temporal, value_units, walk_forward,
)
from mirrorfolio.session import apply_settings, materialize
from mirrorfolio.sources import archives
from mirrorfolio.sources.landed import Tables


class Pipeline:
    """Stages of the holdings, price, ranking and strategy jobs for one table folder."""

    def __init__(self, spark: SparkSession, data_dir: str, checkpoint_stages: bool = True,
                 activity_cutoff: dt.date = eligibility.ACTIVITY_CUTOFF,
                 breadth_limit: float = securities.BREADTH_LIMIT,
                 scenarios: DataFrame | None = None,
                 current_year: int = coverage.CURRENT_YEAR,
                 coverage_stamp: dt.datetime = dt.datetime(2026, 1, 5),
                 snapshot_as_of: dt.date = fundamentals.SNAPSHOT_AS_OF,
                 backtest_end: dt.date = ranking.BACKTEST_END,
                 min_valid_periods: int = ranking.MIN_VALID_PERIODS,
                 strict: bool = False,
                 report_archives: str | None = None,
                 stages: dict[str, DataFrame] | None = None):
        apply_settings(spark)
        self.spark = spark
        self.data_dir = data_dir
        # The four report tables come from the landed Parquet tables, or straight from the
        # quarterly zip archives under ``report_archives`` when that folder is given.
        overrides = archives.archive_tables(spark, report_archives) if report_archives else None
        self.tables = Tables(spark, data_dir, overrides)
        self.checkpoint_stages = checkpoint_stages
        self.activity_cutoff = activity_cutoff
        self.breadth_limit = breadth_limit
        self._scenarios = scenarios
        self.current_year = current_year
        self.coverage_stamp = coverage_stamp
        self.snapshot_as_of = snapshot_as_of
        self.backtest_end = backtest_end
        self.min_valid_periods = min_valid_periods
        self.strict = strict
        # Stages given as tables (for example read back from files an earlier job wrote) stand in
        # for the computed ones; every later stage is built from them.
        for name, df in (stages or {}).items():
            if not isinstance(getattr(type(self), name, None), cached_property):
                raise ValueError(f"unknown stage {name!r}")
            self.__dict__[name] = df

    def _stage(self, df: DataFrame) -> DataFrame:
        return materialize(df) if self.checkpoint_stages else df

    # ---- filings -------------------------------------------------------------------------
    @cached_property
    def parsed_submissions(self) -> DataFrame:
        return filings.parse_submissions(self.tables.filing_submissions)

    @cached_property
    def chosen_filings(self) -> DataFrame:
        return filings.chosen_filings(self.parsed_submissions)

    @cached_property
    def clean_holdings(self) -> DataFrame:
        t = self.tables
        return self._stage(filings.clean_holdings(t.filing_submissions, t.filing_covers, t.filing_summaries, t.filing_lines))

    @cached_property
    def judged_lines(self) -> DataFrame:
        return filings.judged_lines(self.tables.filing_submissions, self.tables.filing_lines)

    @cached_property
    def reported_positions(self) -> DataFrame:
        return ownership.reported_positions(self.clean_holdings)

    @cached_property
    def holdings_as_known(self) -> DataFrame:
        return known_reports.holdings_as_known(known_reports.report_versions(self.parsed_submissions), self.tables.filing_lines)

    @cached_property
    def value_units(self) -> DataFrame:
        lines = self.tables.filing_lines
        prices_then = value_units.period_end_prices(self.parsed_submissions, lines, self.security_map, self.price_history)
        return self._stage(value_units.value_units(self.parsed_submissions, lines, prices_then))

    @cached_property
    def latest_filing_per_quarter(self) -> DataFrame:
        return filings.latest_filing_per_quarter(self.clean_holdings)

    # ---- manager eligibility --------------------------------------------------------------
    @cached_property
    def manager_activity_stats(self) -> DataFrame:
        return eligibility.manager_activity_stats(self.latest_filing_per_quarter, self.activity_cutoff)

    @cached_property
    def eligible_managers(self) -> DataFrame:
        return self._stage(eligibility.eligible_managers(self.manager_activity_stats, cutoff=self.activity_cutoff))

    @cached_property
    def eligibility_funnel(self) -> DataFrame:
        return eligibility.eligibility_funnel(self.manager_activity_stats, cutoff=self.activity_cutoff)

    # ---- securities and screens -----------------------------------------------------------
    @cached_property
    def distinct_cusips(self) -> DataFrame:
        return securities.distinct_cusips(self.clean_holdings)

    @cached_property
    def security_map(self) -> DataFrame:
        return self._stage(securities.security_map(self.distinct_cusips, self.tables.security_listings))

    @cached_property
    def security_map_stats(self) -> DataFrame:
        return securities.security_map_stats(self.security_map)

    @cached_property
    def mapped_holdings(self) -> DataFrame:
        return self._stage(securities.mapped_holdings(self.clean_holdings, self.eligible_managers, self.security_map))

    @cached_property
    def mapping_audit(self) -> DataFrame:
        return securities.mapping_audit(self.clean_holdings, self.eligible_managers, self.mapped_holdings)

    @cached_property
    def breadth_screen(self) -> DataFrame:
        return self._stage(securities.breadth_screen(self.mapped_holdings, self.breadth_limit))

    @cached_property
    def screened_holdings(self) -> DataFrame:
        return securities.screened_holdings(self.mapped_holdings, self.breadth_screen)

    # ---- prices ------------------------------------------------------------------------------
    @cached_property
    def ticker_universe(self) -> DataFrame:
        return prices.ticker_universe(self.security_map)

    @cached_property
    def dedupe_price_bars(self) -> DataFrame:
        return prices.dedupe_price_bars(self.tables.quote_bars)

    def price_history_from(self, quote_bars: DataFrame) -> DataFrame:
        return prices.price_history(prices.dedupe_price_bars(quote_bars), self.ticker_universe)

    @cached_property
    def price_history(self) -> DataFrame:
        return self._stage(self.price_history_from(self.tables.quote_bars))

    @cached_property
    def benchmark_prices(self) -> DataFrame:
        return self._stage(prices.benchmark_prices(self.tables.index_bars))

    @cached_property
    def adjusted_prices(self) -> DataFrame:
        return self._stage(prices.adjusted_prices(self.price_history))

    @cached_property
    def trading_calendar(self) -> DataFrame:
        return self._stage(prices.trading_calendar(self.adjusted_prices))

    @cached_property
    def normalize_tickers(self) -> DataFrame:
        t = self.tables
        return prices.normalize_tickers(t.quote_bars.select("ticker"), t.ticker_fundamentals.select("ticker"),
                                        t.quote_coverage.select("ticker"))

    # ---- download log ----------------------------------------------------------------------
    @cached_property
    def upsert_coverage(self) -> DataFrame:
        return coverage.upsert_coverage(self.tables.quote_coverage)

    @cached_property
    def price_coverage(self) -> DataFrame:
        return coverage.price_coverage(self.ticker_universe, self.price_history, self.upsert_coverage,
                                       self.current_year, self.coverage_stamp)

    @cached_property
    def coverage_status_pivot(self) -> DataFrame:
        return coverage.coverage_status_pivot(self.upsert_coverage)

    @cached_property
    def price_gaps(self) -> DataFrame:
        return coverage.price_gaps(self.ticker_universe, self.upsert_coverage, self.current_year)

    @cached_property
    def refresh_coverage_log(self) -> DataFrame:
        return coverage.refresh_coverage_log(self.tables.quote_coverage, self.price_coverage)

    # ---- fundamentals ---------------------------------------------------------------------
    @cached_property
    def sanitize_fundamentals(self) -> DataFrame:
        return fundamentals.sanitize_fundamentals(self.tables.ticker_fundamentals)

    @cached_property
    def security_snapshot(self) -> DataFrame:
        return fundamentals.security_snapshot(self.price_history, self.tables.ticker_fundamentals, self.snapshot_as_of)

    # ---- manager ranking -------------------------------------------------------------------
    @cached_property
    def snap_to_trading_day(self) -> DataFrame:
        probes = self.ranking_universe.select("filing_date")
        return temporal.snap_to_trading_day(probes, self.trading_calendar)

    @cached_property
    def ranking_universe(self) -> DataFrame:
        return ranking.ranking_universe(self.screened_holdings)

    @cached_property
    def disclosed_stock_lines(self) -> DataFrame:
        t = self.tables
        return self._stage(full_universe.disclosed_stock_lines(self.chosen_filings, t.filing_covers, t.filing_lines, t.security_listings))

    @cached_property
    def conditional_universe(self) -> DataFrame:
        return full_universe.conditional_universe(self.disclosed_stock_lines)

    @cached_property
    def universe_diagnostics(self) -> DataFrame:
        return ranking.universe_diagnostics(self.screened_holdings)

    @cached_property
    def submission_type_counts(self) -> DataFrame:
        return ranking.submission_type_counts(self.screened_holdings)

    @cached_property
    def filing_positions(self) -> DataFrame:
        return self._stage(ranking.filing_positions(self.ranking_universe))

    @cached_property
    def holding_periods(self) -> DataFrame:
        return ranking.holding_periods(self.filing_positions, self.trading_calendar, self.backtest_end)

    @cached_property
    def price_asof_forward(self) -> DataFrame:
        return ranking.price_asof_forward(self.filing_positions, self.adjusted_prices)

    def period_returns_with(self, cash_mode: bool) -> DataFrame:
        return ranking.period_returns(self.holding_periods, self.filing_positions, self.adjusted_prices, cash_mode)

    @cached_property
    def period_returns(self) -> DataFrame:
        return self._stage(self.period_returns_with(False))

    @cached_property
    def priced_coverage(self) -> DataFrame:
        return ranking.priced_coverage(self.period_returns)

    @cached_property
    def drawdown_from_returns(self) -> DataFrame:
        return ranking.drawdown_from_returns(self.period_returns)

    @cached_property
    def manager_performance(self) -> DataFrame:
        return ranking.manager_performance(self.period_returns)

    @cached_property
    def manager_leaderboard(self) -> DataFrame:
        return self._stage(ranking.manager_leaderboard(self.manager_performance, self.min_valid_periods))

    def covered_leaderboard(self, min_coverage: float) -> DataFrame:
        """The leaderboard without holding periods priced to less than ``min_coverage``."""
        thin = F.coalesce(F.col("priced_weight") < min_coverage, F.lit(False))
        return ranking.manager_leaderboard(ranking.manager_performance(self.period_returns.where(~thin)), self.min_valid_periods)

    # ---- cohorts ---------------------------------------------------------------------------
    @cached_property
    def manager_cohorts(self) -> DataFrame:
        return cohorts.manager_cohorts(self.manager_leaderboard)

    @cached_property
    def cohort_holdings(self) -> DataFrame:
        return cohorts.cohort_holdings(self.screened_holdings, self.manager_cohorts)

    @cached_property
    def held_prices(self) -> DataFrame:
        return cohorts.held_prices(self.cohort_holdings, self.price_history)

    @cached_property
    def cohort_extracts(self) -> DataFrame:
        return cohorts.cohort_extract_sizes(self.cohort_holdings, self.held_prices)

    # ---- choices from what was known on each decision day ----------------------------------
    @cached_property
    def eligible_at_decisions(self) -> DataFrame:
        return self._stage(walk_forward.eligible_at_decisions(self.latest_filing_per_quarter, self.decision_days))

    @cached_property
    def decision_days(self) -> DataFrame:
        return self._stage(walk_forward.decision_days(self.clean_holdings, self.trading_calendar))

    @cached_property
    def once_eligible_holdings(self) -> DataFrame:
        """Mapped holdings of every manager that is eligible on some decision day."""
        managers = self.eligible_at_decisions.select("cik").distinct()
        return self._stage(securities.mapped_holdings(self.clean_holdings, managers, self.security_map))

    @cached_property
    def leaderboard_at_decisions(self) -> DataFrame:
        screened = walk_forward.screened_at_decisions(self.once_eligible_holdings, self.eligible_at_decisions,
                                                      self.decision_days, self.breadth_limit)
        positions = self._stage(ranking.filing_positions(ranking.ranking_universe(self.once_eligible_holdings)))
        returns = walk_forward.returns_at_decisions(positions, self.trading_calendar, self.adjusted_prices, self.decision_days, screened)
        return self._stage(walk_forward.leaderboard_at_decisions(returns, self.min_valid_periods))

    @cached_property
    def known_cohort_holdings(self) -> DataFrame:
        return self._stage(walk_forward.known_cohort_holdings(self.once_eligible_holdings, self.leaderboard_at_decisions, self.scenarios))

    # ---- strategy ----------------------------------------------------------------------------
    @cached_property
    def scenarios(self) -> DataFrame:
        if self._scenarios is not None:
            return self._scenarios
        return self.tables.backtest_scenarios

    @cached_property
    def scenario_holdings(self) -> DataFrame:
        members = consensus.scenario_cohorts(self.manager_leaderboard, self.scenarios)
        return self._stage(cohorts.cohort_holdings(self.screened_holdings, members))

    @cached_property
    def periods_with_lookback(self) -> DataFrame:
        return consensus.periods_with_lookback(self.scenarios, self.scenario_holdings)

    @cached_property
    def consensus_weights(self) -> DataFrame:
        return consensus.consensus_weights(self.scenarios, self.scenario_holdings, self.periods_with_lookback)

    @cached_property
    def top_stocks_per_quarter(self) -> DataFrame:
        return self._stage(consensus.top_stocks_per_quarter(self.scenarios, self.consensus_weights))

    @cached_property
    def quarterly_picks(self) -> DataFrame:
        return self._stage(consensus.quarterly_picks(self.top_stocks_per_quarter, self.price_history))

    @cached_property
    def picked_history(self) -> DataFrame:
        """Price history of the tickers that any scenario picked."""
        return self._stage(self.price_history.join(self.quarterly_picks.select("ticker").distinct(), "ticker", "left_semi"))

    @cached_property
    def picked_daily_bars(self) -> DataFrame:
        return self._stage(portfolio.picked_daily_bars(self.quarterly_picks, self.price_history))

    @cached_property
    def forward_fill_prices(self) -> DataFrame:
        return portfolio.forward_fill_prices(self.quarterly_picks, self.price_history)

    @cached_property
    def schedule_candidates(self) -> DataFrame:
        return self._stage(portfolio.schedule_candidates(self.scenarios, self.quarterly_picks, self.picked_daily_bars))

    @cached_property
    def rebalance_schedule(self) -> DataFrame:
        return self._stage(portfolio.rebalance_schedule(self.schedule_candidates))

    @cached_property
    def schedule_failures(self) -> DataFrame:
        return portfolio.schedule_failures(self.scenarios, self.schedule_candidates, self.rebalance_schedule)

    @cached_property
    def quarter_members(self) -> DataFrame:
        return self._stage(portfolio.quarter_members(self.rebalance_schedule, self.picked_daily_bars))

    @cached_property
    def rebalance_ledger(self) -> DataFrame:
        return self._stage(portfolio.rebalance_ledger(self.scenarios, self.rebalance_schedule, self.quarter_members,
                                                      self.quarterly_picks, self.picked_daily_bars))

    @cached_property
    def run_status(self) -> DataFrame:
        return self._stage(portfolio.run_status(self.scenarios, self.schedule_failures, self.rebalance_ledger))

    @cached_property
    def daily_nav(self) -> DataFrame:
        return portfolio.daily_nav(self.rebalance_schedule, self.quarter_members, self.rebalance_ledger,
                                   self.quarterly_picks, self.picked_daily_bars)

    @cached_property
    def strategy_daily(self) -> DataFrame:
        """Daily portfolio of every scenario, failed ones included (their figures are not meaningful)."""
        return self._stage(portfolio.strategy_daily(self.daily_nav, self.rebalance_schedule, self.rebalance_ledger))

    def successful(self, df: DataFrame) -> DataFrame:
        """Rows of scenarios whose run succeeds; with ``strict`` a failed run stops the job instead."""
        if self.strict:
            portfolio.raise_on_failure(self.run_status)
            return df
        ok = self.run_status.where(F.col("failure").isNull()).select("scenario_id")
        return df.join(ok, "scenario_id", "left_semi")

    def schedulable(self, df: DataFrame) -> DataFrame:
        """Rows of scenarios that can be scheduled (enough quarters, a start day)."""
        if self.strict:
            portfolio.raise_on_failure(self.schedule_failures)
            return df
        ok = self.schedule_failures.where(F.col("failure").isNull()).select("scenario_id")
        return df.join(ok, "scenario_id", "left_semi")

    @cached_property
    def strategy_backtest(self) -> DataFrame:
        return self.successful(self.strategy_daily.select(*portfolio.STRATEGY_COLUMNS))

    # ---- comparison and reports --------------------------------------------------------------
    @cached_property
    def benchmark_returns(self) -> DataFrame:
        return performance.benchmark_returns(self.scenarios, self.benchmark_prices)

    @cached_property
    def rebase_benchmark(self) -> DataFrame:
        return performance.rebase_benchmark(self.strategy_daily, self.benchmark_prices, self.scenarios)

    @cached_property
    def compare_to_benchmark(self) -> DataFrame:
        return self.successful(performance.compare_to_benchmark(self.strategy_daily, self.benchmark_returns))

    @cached_property
    def performance_scorecard_all(self) -> DataFrame:
        return performance.performance_scorecard(self.strategy_daily, self.rebase_benchmark, self.scenarios)

    @cached_property
    def holdings_at_date_all(self) -> DataFrame:
        return performance.holdings_at_date(self.strategy_daily, self.scenarios, self.quarterly_picks)

    @cached_property
    def holding_fact_sheet_all(self) -> DataFrame:
        return performance.holding_fact_sheet(self.holdings_at_date_all, self.security_snapshot)

    @cached_property
    def scenario_sweep(self) -> DataFrame:
        daily = self.strategy_daily
        per_run = daily.groupBy("scenario_id").agg(
            F.count(F.lit(1)).alias("n_days"),
            F.sum("transaction_cost").alias("total_cost"),
            F.max_by("portfolio_value", F.struct("date", "quarter")).alias("final_value"),
            F.max_by("cum_return", F.struct("date", "quarter")).alias("total_return"),
        )
        quarters = self.rebalance_ledger.groupBy("scenario_id").agg(F.count(F.lit(1)).alias("n_quarters"))
        card = self.performance_scorecard_all
        port = card.where(F.col("series") == "portfolio").select("scenario_id", "sharpe", "cagr", "max_drawdown")
        bench = card.where(F.col("series") == "benchmark").select("scenario_id", F.col("cagr").alias("benchmark_cagr"))
        ok = F.col("failure").isNull()
        cols = ["n_days", "n_quarters", "total_cost", "final_value", "total_return", "sharpe", "cagr",
                "max_drawdown", "benchmark_cagr"]
        return (
            self.run_status.join(per_run, "scenario_id", "left").join(quarters, "scenario_id", "left")
            .join(port, "scenario_id", "left").join(bench, "scenario_id", "left")
            .select("scenario_id", F.when(ok, "ok").otherwise("failed").alias("status"),
                    *[F.when(ok, F.col(c)).alias(c) for c in cols])
        )

    # ---- query views: contract columns, failed runs left out (reported by the sweep) ------------
    @cached_property
    def checked_benchmark_prices(self) -> DataFrame:
        bench = self.benchmark_prices
        if bench.isEmpty():
            raise ValueError("no benchmark bars in the requested range")
        return bench

    def top_of_leaderboard(self, k: int = 20) -> DataFrame:
        return self.manager_leaderboard.where(F.col("rank") <= k)

    @cached_property
    def schedule_view(self) -> DataFrame:
        return self.schedulable(self.rebalance_schedule.drop("failure"))

    @cached_property
    def membership_view(self) -> DataFrame:
        return self.schedulable(portfolio.membership_changes(self.quarter_members))

    @cached_property
    def trades_view(self) -> DataFrame:
        return self.schedulable(portfolio.rebalance_trades(self.quarter_members))

    @cached_property
    def ledger_view(self) -> DataFrame:
        return self.successful(self.rebalance_ledger.drop("failure"))

    @cached_property
    def nav_view(self) -> DataFrame:
        return self.successful(self.daily_nav)

    @cached_property
    def profit_view(self) -> DataFrame:
        return self.successful(portfolio.profit_attribution(self.rebalance_schedule, self.quarter_members, self.rebalance_ledger,
                                                            self.daily_nav, self.picked_daily_bars))

    @cached_property
    def ok_strategy(self) -> DataFrame:
        return self.successful(self.strategy_daily)

    @cached_property
    def ok_rebased(self) -> DataFrame:
        return performance.rebase_benchmark(self.ok_strategy, self.benchmark_prices, self.scenarios)

    @cached_property
    def rebase_view(self) -> DataFrame:
        return self.ok_rebased

    @cached_property
    def log_returns_view(self) -> DataFrame:
        return performance.cumulative_log_returns(self.ok_strategy, self.ok_rebased)

    @cached_property
    def drawdown_view(self) -> DataFrame:
        return performance.drawdown_from_values(self.ok_strategy, self.ok_rebased)

    @cached_property
    def flags_view(self) -> DataFrame:
        return performance.flag_reporting_dates(self.ok_strategy)

    @cached_property
    def scorecard_view(self) -> DataFrame:
        return performance.performance_scorecard(self.ok_strategy, self.ok_rebased, self.scenarios)

    @cached_property
    def scorecard_vs_view(self) -> DataFrame:
        return performance.scorecard_vs_benchmark(self.scorecard_view)

    @cached_property
    def holdings_view(self) -> DataFrame:
        return performance.holdings_at_date(self.ok_strategy, self.scenarios, self.quarterly_picks)

    @cached_property
    def fact_sheet_view(self) -> DataFrame:
        return performance.holding_fact_sheet(self.holdings_view, self.security_snapshot)

    @cached_property
    def fact_sheet_report_view(self) -> DataFrame:
        return performance.fact_sheet_report(self.fact_sheet_view)
