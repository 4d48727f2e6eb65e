"""Query entry points: each takes a session and a folder of landed tables and returns a DataFrame.

Most functions are a view on one stage of ``Pipeline``. Those that stand for whole jobs run the job
from ``mirrorfolio.plans.jobs``, which writes its files to a fresh folder under the session's
shared folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from mirrorfolio.operators import capacity, manager_skill, ownership, performance, similarity
from mirrorfolio.plans import jobs
from mirrorfolio.plans.pipeline import Pipeline
from mirrorfolio.session import ensure_checkpoint_dir


def fresh_folder(spark: SparkSession) -> str:
    """A new output folder under the session's shared folder, for jobs that are called as queries."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/outputs/{uuid.uuid4().hex}"


def parse_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed holdings-report submissions with parsed dates and filing delay."""
    p = Pipeline(spark, data_dir)
    return p.parsed_submissions


def chosen_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which filing represents each archive, manager and period, with its delay."""
    p = Pipeline(spark, data_dir)
    return p.chosen_filings


def clean_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean holding lines of the chosen filing per archive, manager and period."""
    return jobs.clean_filings_job(spark, data_dir, fresh_folder(spark))


def latest_filing_per_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """One reporting record per archive, manager and period."""
    p = Pipeline(spark, data_dir)
    return p.latest_filing_per_quarter


def manager_activity_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reporting span, report count, mean assets and filing regularity per manager."""
    p = Pipeline(spark, data_dir)
    return p.manager_activity_stats


def eligible_managers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Managers with long, regular, large histories still reporting at the cutoff."""
    return jobs.whitelist_job(spark, data_dir, fresh_folder(spark))


def eligibility_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Managers in total and passing each eligibility rule."""
    p = Pipeline(spark, data_dir)
    return p.eligibility_funnel


def distinct_cusips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct security ids of clean holdings, sent for mapping."""
    p = Pipeline(spark, data_dir)
    return p.distinct_cusips


def security_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each security id resolved to one ticker listing."""
    return jobs.security_map_job(spark, data_dir, fresh_folder(spark))


def security_map_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids in total, mapped, unmapped and distinct tickers."""
    p = Pipeline(spark, data_dir)
    return p.security_map_stats


def mapped_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean holdings of eligible managers joined to common-stock tickers and weighted."""
    return jobs.mapping_stage_job(spark, data_dir, fresh_folder(spark))


def mapping_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and managers per archive before and after the manager filter, with a total."""
    p = Pipeline(spark, data_dir)
    return p.mapping_audit


def breadth_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean distinct US stocks per report and manager, and whether it passes."""
    p = Pipeline(spark, data_dir)
    return p.breadth_screen


def screened_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mapped holdings of managers passing the breadth screen."""
    return jobs.screening_stage_job(spark, data_dir, fresh_folder(spark))


def ticker_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct common-stock tickers whose prices are loaded."""
    p = Pipeline(spark, data_dir)
    return p.ticker_universe


def dedupe_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """One quote bar per ticker and date, latest download wins."""
    p = Pipeline(spark, data_dir)
    return p.dedupe_price_bars


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidated daily bars of the ticker universe with a year column."""
    return jobs.price_dataset_job(spark, data_dir, fresh_folder(spark))


def refresh_price_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The price table with one year replaced by freshly loaded bars."""
    return jobs.incremental_prices_job(spark, data_dir, fresh_folder(spark))


def upsert_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current download status per year and ticker."""
    return jobs.current_coverage_job(spark, data_dir, fresh_folder(spark))


def coverage_report_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged download log written as a CSV report and read back, as runs keep it between loads."""
    return jobs.coverage_report_job(spark, data_dir, fresh_folder(spark))


def normalize_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join-key form of every raw ticker spelling."""
    p = Pipeline(spark, data_dir)
    return p.normalize_tickers


def price_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next download-log entry per universe ticker and year."""
    p = Pipeline(spark, data_dir)
    return p.price_coverage


def coverage_status_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year by status counts of the current download log."""
    p = Pipeline(spark, data_dir)
    return p.coverage_status_pivot


def price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Universe ticker-years not settled yet and the year to resume from."""
    p = Pipeline(spark, data_dir)
    return p.price_gaps


def refresh_coverage_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored download log merged with a run's new profile rows."""
    return jobs.coverage_job(spark, data_dir, fresh_folder(spark))


def benchmark_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """De-duplicated daily bars of the benchmark fund; fails when empty."""
    return jobs.benchmark_job(spark, data_dir, fresh_folder(spark))


def sanitize_fundamentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed fundamentals per ticker with junk as null."""
    p = Pipeline(spark, data_dir)
    return p.sanitize_fundamentals


def security_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest bar of every loaded ticker with its fundamentals."""
    return jobs.snapshot_job(spark, data_dir, fresh_folder(spark))


def adjusted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid bars keyed by normalised ticker with adjusted open."""
    p = Pipeline(spark, data_dir)
    return p.adjusted_prices


def trading_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbered distinct dates that have a valid price."""
    p = Pipeline(spark, data_dir)
    return p.trading_calendar


def snap_to_trading_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next, on-or-after and on-or-before trading day of each filing date."""
    p = Pipeline(spark, data_dir)
    return p.snap_to_trading_day


def ranking_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """US common-stock lines used to rank managers."""
    p = Pipeline(spark, data_dir)
    return p.ranking_universe


def universe_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of the ranking universe before the US filter."""
    p = Pipeline(spark, data_dir)
    return p.universe_diagnostics


def submission_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most frequent submission types of screened holdings."""
    p = Pipeline(spark, data_dir)
    return p.submission_type_counts


def filing_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed value and weight per filing and ticker."""
    p = Pipeline(spark, data_dir)
    return p.filing_positions


def holding_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy-trading periods of each manager."""
    p = Pipeline(spark, data_dir)
    return p.holding_periods


def price_asof_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """First valid bar on or after each held ticker's period end."""
    p = Pipeline(spark, data_dir)
    return p.price_asof_forward


def period_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted return and priced share of each holding period."""
    p = Pipeline(spark, data_dir)
    return p.period_returns


def priced_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holding periods with their priced share and coverage flag."""
    p = Pipeline(spark, data_dir)
    return p.priced_coverage


def drawdown_from_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compounded wealth and drawdown per manager and period."""
    p = Pipeline(spark, data_dir)
    return p.drawdown_from_returns


def manager_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compounded, annualised and risk-adjusted performance per manager."""
    p = Pipeline(spark, data_dir)
    return p.manager_performance


def manager_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Managers with enough valid periods ranked by Sharpe ratio."""
    p = Pipeline(spark, data_dir)
    return p.manager_leaderboard


def rank_managers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top of the manager leaderboard."""
    return jobs.rank_managers_job(spark, data_dir, fresh_folder(spark))


def manager_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nested top-10, top-20 and top-30 cohorts."""
    p = Pipeline(spark, data_dir)
    return p.manager_cohorts


def cohort_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """US-listed screened holdings of each cohort."""
    p = Pipeline(spark, data_dir)
    return p.cohort_holdings


def held_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price bars of the tickers each cohort ever held."""
    p = Pipeline(spark, data_dir)
    return p.held_prices


def cohort_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Managers, rows, tickers and price rows of each cohort's extracts."""
    return jobs.cohort_extracts_job(spark, data_dir, fresh_folder(spark))


def periods_with_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report periods each strategy run uses."""
    p = Pipeline(spark, data_dir)
    return p.periods_with_lookback


def consensus_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed weight per scenario, period and ticker."""
    p = Pipeline(spark, data_dir)
    return p.consensus_weights


def top_stocks_per_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consensus top-N stocks per scenario and period."""
    p = Pipeline(spark, data_dir)
    return p.top_stocks_per_quarter


def quarterly_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Picks with their first tradable date and price after the lag."""
    p = Pipeline(spark, data_dir)
    return p.quarterly_picks


def forward_fill_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date grid of picked tickers with forward-filled closes."""
    p = Pipeline(spark, data_dir)
    return p.forward_fill_prices


def rebalance_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade date and exclusive end of each traded quarter."""
    p = Pipeline(spark, data_dir)
    return p.schedule_view


def membership_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names leaving, entering or staying at each rebalance."""
    p = Pipeline(spark, data_dir)
    return p.membership_view


def rebalance_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drifted weight, target weight and trade per rebalance and name."""
    p = Pipeline(spark, data_dir)
    return p.trades_view


def rebalance_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capital, turnover and cost of each traded quarter."""
    p = Pipeline(spark, data_dir)
    return p.ledger_view


def daily_nav(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily portfolio value at the filled adjusted close."""
    p = Pipeline(spark, data_dir)
    return p.nav_view


def profit_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profit or loss of each stock in each traded quarter."""
    return Pipeline(spark, data_dir).profit_view


def strategy_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily portfolio of each scenario with returns and costs."""
    return jobs.strategy_job(spark, data_dir, fresh_folder(spark))


def benchmark_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark returns and value over each scenario's range."""
    p = Pipeline(spark, data_dir)
    return p.benchmark_returns


def compare_to_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strategy and benchmark side by side per day."""
    return jobs.comparison_job(spark, data_dir, fresh_folder(spark))


def rebase_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark value rebased to the strategy's first day."""
    p = Pipeline(spark, data_dir)
    return p.rebase_view


def cumulative_log_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running log returns of strategy and benchmark."""
    p = Pipeline(spark, data_dir)
    return p.log_returns_view


def drawdown_from_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily drawdowns of strategy and benchmark."""
    p = Pipeline(spark, data_dir)
    return p.drawdown_view


def flag_reporting_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade-day and period-end flags of each strategy day."""
    p = Pipeline(spark, data_dir)
    return p.flags_view


def performance_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sharpe, Sortino, CAGR and drawdown per scenario and series."""
    p = Pipeline(spark, data_dir)
    return p.scorecard_view


def scorecard_vs_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scorecard metric of strategy and benchmark side by side."""
    p = Pipeline(spark, data_dir)
    return p.scorecard_vs_view


def holdings_at_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbered holdings of each strategy on the chosen day."""
    p = Pipeline(spark, data_dir)
    return p.holdings_view


def holding_fact_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current holdings with nineteen snapshot fields."""
    p = Pipeline(spark, data_dir)
    return p.fact_sheet_view


def fact_sheet_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact sheet as display text."""
    p = Pipeline(spark, data_dir)
    return p.fact_sheet_report_view


def scenario_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scenario's run summary, failures reported."""
    return jobs.sweep_job(spark, data_dir, fresh_folder(spark))


def default_strategy_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strategy with the default settings compared with the benchmark (scenario 0)."""
    return jobs.run_default_strategy(spark, data_dir, fresh_folder(spark))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw holding lines per archive: kept, or rejected and why."""
    return jobs.cleaning_audit_job(spark, data_dir, fresh_folder(spark))


def coverage_filtered_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manager ranks with and without thinly priced periods."""
    return jobs.coverage_filtered_ranking_job(spark, data_dir, fresh_folder(spark))


def position_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every manager bought, sold and kept from one report to the next."""
    p = Pipeline(spark, data_dir)
    return ownership.position_changes(p.reported_positions, p.security_map)


def stock_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Managers holding, entering and leaving each US stock per quarter."""
    p = Pipeline(spark, data_dir)
    return ownership.stock_ownership(p.reported_positions, p.security_map)


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily portfolios of every scenario, chosen only from what was known on each decision day."""
    return jobs.walk_forward_job(spark, data_dir, fresh_folder(spark))


def holdings_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each holdings report said over time, as intervals of days."""
    history = jobs.known_holdings_job(spark, data_dir, fresh_folder(spark))
    return history.select("accession_number", "cik", "periodofreport", "known_from", "known_to", "cusip", "shares", "value")


def value_unit_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """The unit in which each filing reports its values, and their sum in dollars."""
    return jobs.value_unit_job(spark, data_dir, fresh_folder(spark))


def conditional_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranking universe from the full disclosed portfolios of all managers."""
    return Pipeline(spark, data_dir).conditional_universe


def issuer_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickers for holding lines without a usable cusip, found by similar issuer names."""
    t = Pipeline(spark, data_dir).tables
    return similarity.issuer_name_matches(similarity.unmapped_issuers(t.filing_lines, t.security_listings), t.security_listings)


def manager_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most similar portfolios of each manager in every report period."""
    return similarity.manager_overlap(Pipeline(spark, data_dir).reported_positions)


def rolling_market_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-year rolling beta, alpha and fit of each strategy against the benchmark."""
    return performance.rolling_market_exposure(Pipeline(spark, data_dir).compare_to_benchmark)


def ranking_uncertainty(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far luck could move each manager's Sharpe ratio and rank."""
    p = Pipeline(spark, data_dir)
    return manager_skill.ranking_uncertainty(p.period_returns, p.manager_performance, p.manager_leaderboard)


def rank_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How managers move between performance fifths from one year to the next."""
    return manager_skill.rank_persistence(Pipeline(spark, data_dir).period_returns)


def disclosure_delay_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """What copying each manager loses because holdings become public only weeks later."""
    return jobs.delay_cost_job(spark, data_dir, fresh_folder(spark))


def strategy_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much money each rebalance could carry within a tenth of the daily trading."""
    p = Pipeline(spark, data_dir)
    return capacity.strategy_capacity(p.ledger_view, p.trades_view, p.picked_history)
