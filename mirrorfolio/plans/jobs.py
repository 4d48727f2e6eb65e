"""Whole jobs: compose the pipeline stages and write their results.

Each job reads a folder of landed tables and writes under an output folder it is given. Stage
tables are Parquet (partitioned where later runs rewrite parts of them), reports are CSV with a
header. The functions return the DataFrame they wrote (read back from disk where that matters),
so callers can chain or inspect them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorfolio.operators import corporate_actions, coverage, filings, known_reports, manager_skill, portfolio, ranking, value_units, walk_forward
from mirrorfolio.plans.pipeline import Pipeline
from mirrorfolio.sources import sinks
from mirrorfolio.sources.quote_downloads import scan_quote_downloads
from mirrorfolio.sources.stages import scan_price_history, scan_screened_holdings

DEFAULT_START = dt.date(2013, 8, 16)
DEFAULT_END = dt.date(2026, 3, 31)
DEFAULT_CAPITAL = 10_000.0
DEFAULT_MANAGERS = 10
DEFAULT_STOCKS = 10
DEFAULT_COST_RATE = 0.001


def _out(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


# ---- holdings ---------------------------------------------------------------------------------
def clean_filings_job(spark: SparkSession, data_dir: str, out_dir: str, report_archives: str | None = None) -> DataFrame:
    """Raw report tables of every archive to clean holdings, one Parquet partition per archive.

    The report tables are the landed ones in ``data_dir``, or are read straight from the
    quarterly zip archives under ``report_archives``. Archives without clean rows produce no
    partition.
    """
    p = Pipeline(spark, data_dir, report_archives=report_archives)
    return sinks.write_per_archive(p.clean_holdings, _out(out_dir, "clean_holdings"))


def cleaning_audit_job(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write every rejected holding line with its reason; returns lines and filings per archive and reason."""
    judged = Pipeline(spark, data_dir).judged_lines
    sinks.write_table(judged.where(F.col("reason") != "kept"), _out(out_dir, "rejected_lines"))
    return filings.cleaning_audit(judged)


def known_holdings_job(spark: SparkSession, data_dir: str, out_dir: str, days: list[dt.date] | None = None) -> DataFrame:
    """Write the history of what each report said; returns it, or what was known on each of ``days``."""
    history = sinks.write_table(Pipeline(spark, data_dir).holdings_as_known, _out(out_dir, "holdings_as_known"))
    return history if days is None else known_reports.known_on(history, days)


def value_unit_job(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Find the unit of every filing; writes the holding lines in dollars and a report of the repaired filings."""
    p = Pipeline(spark, data_dir)
    sinks.write_table(value_units.lines_in_dollars(p.tables.filing_lines, p.value_units), _out(out_dir, "lines_in_dollars"))
    repaired = p.value_units.where(F.col("status") == "repaired").join(p.parsed_submissions, "accession_number")
    sinks.write_csv(repaired, _out(out_dir, "repaired_filings"))
    return p.value_units


def identifier_succession_job(positions: DataFrame, out_dir: str) -> DataFrame:
    """The successor and current identifier of every cusip among ``positions`` (see ``Pipeline.reported_positions``), as a table."""
    return sinks.write_table(corporate_actions.identifier_succession(positions), _out(out_dir, "identifier_succession"))


def split_adjusted_job(positions: DataFrame, out_dir: str) -> DataFrame:
    """Write the stock splits that ``positions`` show; returns the position changes net of them."""
    splits = sinks.write_table(corporate_actions.inferred_splits(positions), _out(out_dir, "inferred_splits"))
    return corporate_actions.split_adjusted_changes(positions, splits)


def whitelist_job(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """The eligible manager list as a table."""
    p = Pipeline(spark, data_dir)
    return sinks.write_table(p.eligible_managers, _out(out_dir, "eligible_managers"))


def security_map_job(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """The resolved security map as a table."""
    p = Pipeline(spark, data_dir)
    return sinks.write_table(p.security_map, _out(out_dir, "security_map"))


def mapping_stage_job(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Holdings of eligible managers mapped to tickers, one partition per archive."""
    p = Pipeline(spark, data_dir)
    return sinks.write_per_archive(p.mapped_holdings, _out(out_dir, "mapped_holdings"))


def screening_stage_job(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Mapped holdings of the managers that pass the breadth screen, one partition per archive."""
    p = Pipeline(spark, data_dir)
    return sinks.write_per_archive(p.screened_holdings, _out(out_dir, "screened_holdings"))


# ---- prices -----------------------------------------------------------------------------------
def price_dataset_job(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Fresh build of the price dataset: year partitions sorted by ticker and date, then one
    consolidated table with a fixed schema."""
    p = Pipeline(spark, data_dir)
    parts = _out(out_dir, "price_parts")
    sinks.write_by_year(p.price_history, parts, mode="fresh")
    return sinks.consolidate_prices(spark, parts, _out(out_dir, "prices"))


def refresh_price_year_job(spark: SparkSession, data_dir: str, prices_dir: str, year: int = 2025) -> DataFrame:
    """Replace one year partition of a price dataset with freshly loaded bars; other years stay.

    Only that year's bars are read, de-duplicated and written.
    """
    p = Pipeline(spark, data_dir)
    of_year = p.tables.quote_bars.where(F.col("date").between(dt.date(year, 1, 1), dt.date(year, 12, 31)))
    return sinks.overwrite_year(spark, p.price_history_from(of_year), prices_dir, year)


def incremental_prices_job(spark: SparkSession, data_dir: str, out_dir: str, year: int = 2025,
                           cut: dt.datetime = dt.datetime(2026, 1, 4)) -> DataFrame:
    """The price dataset as of ``cut``, with one year then refreshed from all bars loaded since."""
    p = Pipeline(spark, data_dir)
    path = _out(out_dir, "price_parts")
    sinks.write_by_year(p.price_history_from(p.tables.quote_bars.where(F.col("fetched_at") < F.lit(cut))), path)
    return refresh_price_year_job(spark, data_dir, path, year)


def load_quotes_job(spark: SparkSession, requests: DataFrame, out_dir: str, log: DataFrame | None = None,
                    current_year: int = coverage.CURRENT_YEAR, stamp: dt.datetime = dt.datetime(2026, 1, 5)) -> DataFrame:
    """Load the quote downloads of ``requests`` (path, year, tickers) as bars by year.

    Also writes a log entry for every requested ticker and year; ``log`` is the current download
    log, whose attempts go on counting.
    """
    parts = _out(out_dir, "quotes")
    sinks.write_by_year(scan_quote_downloads(requests), parts)
    bars = spark.read.schema(sinks.PRICE_SCHEMA).parquet(parts)
    asked = requests.select("year", F.explode("tickers").alias("ticker")).distinct()
    current = spark.createDataFrame([], coverage.COVERAGE_SCHEMA) if log is None else log
    sinks.write_table(coverage.log_entries(asked, bars, current, current_year, stamp), _out(out_dir, "download_log"))
    return bars


def coverage_job(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """The merged download log after a load run (new profile rows win over stored ones)."""
    p = Pipeline(spark, data_dir)
    return sinks.write_table(p.refresh_coverage_log, _out(out_dir, "coverage_log"))


def load_outcomes_job(attempts: DataFrame, out_dir: str, current_year: int = coverage.CURRENT_YEAR) -> DataFrame:
    """The status of every ticker-year replayed from its download ``attempts``, as a table."""
    return sinks.write_table(coverage.load_outcomes(attempts, current_year), _out(out_dir, "load_outcomes"))


def current_coverage_job(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """The stored download log merged to one current row per year and ticker."""
    p = Pipeline(spark, data_dir)
    return sinks.write_table(p.upsert_coverage, _out(out_dir, "current_coverage"))


def coverage_report_job(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """The merged download log as a CSV report, read back typed as the next run would read it."""
    p = Pipeline(spark, data_dir)
    path = _out(out_dir, "current_coverage_csv")
    sinks.write_csv(p.upsert_coverage, path)
    return sinks.read_csv_report(spark, path, coverage.COVERAGE_SCHEMA)


def benchmark_job(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """The benchmark series as one table sorted by date; an empty result is an error."""
    p = Pipeline(spark, data_dir)
    return sinks.write_sorted_extract(p.checked_benchmark_prices, _out(out_dir, "benchmark_prices"), ["date"],
                                      single_file=True)


def snapshot_job(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """The per-ticker snapshot table."""
    p = Pipeline(spark, data_dir)
    return sinks.write_table(p.security_snapshot, _out(out_dir, "security_snapshot"))


# ---- ranking and cohorts -------------------------------------------------------------------------
def rank_managers_job(spark: SparkSession, data_dir: str, out_dir: str, k: int = 20) -> DataFrame:
    """Rank the managers and write the four CSV reports; returns the top ``k`` of the leaderboard."""
    p = Pipeline(spark, data_dir)
    sinks.write_csv(p.period_returns, _out(out_dir, "period_returns"))
    sinks.write_csv(p.manager_performance, _out(out_dir, "manager_summary"))
    sinks.write_csv(p.manager_leaderboard, _out(out_dir, "manager_leaderboard"))
    sinks.write_csv(p.universe_diagnostics, _out(out_dir, "universe_diagnostics"))
    return p.top_of_leaderboard(k)


def rank_managers_from_stages_job(spark: SparkSession, data_dir: str, screened_path: str, prices_path: str,
                                  out_dir: str, k: int = 20) -> DataFrame:
    """Rank the managers from files earlier jobs wrote: screened holdings and the price dataset.

    The files are conformed to the columns the ranking needs (case-insensitive spellings, typed),
    then the same reports as ``rank_managers_job`` are written.
    """
    stages = {"screened_holdings": scan_screened_holdings(spark, screened_path),
              "price_history": scan_price_history(spark, prices_path)}
    p = Pipeline(spark, data_dir, stages=stages)
    sinks.write_csv(p.period_returns, _out(out_dir, "period_returns"))
    sinks.write_csv(p.manager_performance, _out(out_dir, "manager_summary"))
    sinks.write_csv(p.manager_leaderboard, _out(out_dir, "manager_leaderboard"))
    sinks.write_csv(p.universe_diagnostics, _out(out_dir, "universe_diagnostics"))
    return p.top_of_leaderboard(k)


def coverage_filtered_ranking_job(spark: SparkSession, data_dir: str, out_dir: str,
                                  min_coverage: float = ranking.MIN_COVERAGE) -> DataFrame:
    """Write the leaderboard without thinly priced periods; returns it beside the full leaderboard."""
    p = Pipeline(spark, data_dir)
    filtered = sinks.write_table(p.covered_leaderboard(min_coverage), _out(out_dir, "covered_leaderboard"))
    return ranking.coverage_filtered_ranking(p.period_returns, p.manager_leaderboard, filtered, min_coverage)


def delay_cost_job(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write each disclosed portfolio's own and copied return; returns what copying cost per manager."""
    p = Pipeline(spark, data_dir)
    compared = manager_skill.own_and_copied_returns(p.period_returns, p.filing_positions, p.adjusted_prices)
    return manager_skill.disclosure_delay_cost(sinks.write_table(compared, _out(out_dir, "own_and_copied_returns")))


def cohort_extracts_job(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write holdings and prices of each cohort as ordered extracts; returns their sizes."""
    p = Pipeline(spark, data_dir)
    holdings, held = p.cohort_holdings, p.held_prices
    for size in (10, 20, 30):
        sinks.write_sorted_extract(holdings.where(F.col("cohort_size") == size).drop("cohort_size"),
                                   _out(out_dir, f"top{size}_holdings"), ["cik", "periodofreport", "ticker"])
        sinks.write_sorted_extract(held.where(F.col("cohort_size") == size).drop("cohort_size"),
                                   _out(out_dir, f"top{size}_prices"), ["ticker", "date"])
    return p.cohort_extracts


# ---- strategy -----------------------------------------------------------------------------------
def strategy_job(spark: SparkSession, data_dir: str, out_dir: str, strict: bool = False) -> DataFrame:
    """Run every scenario and write the daily portfolios as CSV (ticker lists as JSON text).

    With ``strict`` the job stops on the first failed scenario; otherwise failed scenarios are
    left out here and reported by ``sweep_job``.
    """
    p = Pipeline(spark, data_dir, strict=strict)
    daily = p.strategy_backtest
    sinks.write_csv(daily, _out(out_dir, "daily_portfolio"), partition_by=["scenario_id"])
    return daily


def walk_forward_job(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Run every scenario on choices made without looking ahead.

    Writes the daily portfolios, which are returned, and the scenarios that failed with the reason.
    """
    known = Pipeline(spark, data_dir)
    p = Pipeline(spark, data_dir, stages={"scenario_holdings": known.known_cohort_holdings, "price_history": known.price_history})
    sinks.write_csv(p.run_status.where(F.col("failure").isNotNull()), _out(out_dir, "failed_scenarios"))
    daily = walk_forward.daily_portfolio(p.strategy_backtest, p.scenarios, p.scenario_holdings)
    return sinks.write_table(daily, _out(out_dir, "walk_forward_portfolio"))


def comparison_job(spark: SparkSession, data_dir: str, out_dir: str, strict: bool = False) -> DataFrame:
    """Run every scenario, join the benchmark, and write the comparison as CSV."""
    p = Pipeline(spark, data_dir, strict=strict)
    cmp = p.compare_to_benchmark
    sinks.write_csv(cmp, _out(out_dir, "comparison"), partition_by=["scenario_id"])
    return cmp


def sweep_job(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Every scenario in one job: daily portfolios of the successful runs and the sweep summary,
    where a failed run is reported with status ``failed`` instead of stopping the sweep."""
    p = Pipeline(spark, data_dir)
    sinks.write_table(p.ok_strategy.select(*portfolio.STRATEGY_COLUMNS), _out(out_dir, "daily_portfolios"),
                      partition_by=["scenario_id"])
    return sinks.write_table(p.scenario_sweep, _out(out_dir, "sweep_summary"))


def single_scenario(spark: SparkSession, start: dt.date, end: dt.date, capital: float, managers_m: int,
                    stocks_n: int, cost_rate: float, scenario_id: int = 0) -> DataFrame:
    """A one-row scenario table from explicit settings."""
    return spark.createDataFrame(
        [(scenario_id, start, end, float(capital), int(managers_m), int(stocks_n), float(cost_rate))],
        "scenario_id bigint, start_date date, end_date date, initial_capital double, managers_m int, "
        "stocks_n int, cost_rate double")


def run_default_strategy(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END,
                         capital: float = DEFAULT_CAPITAL, managers_m: int = DEFAULT_MANAGERS,
                         stocks_n: int = DEFAULT_STOCKS, cost_rate: float = DEFAULT_COST_RATE) -> DataFrame:
    """The strategy entry point: one run with the given settings, compared with the benchmark.

    A run that cannot be carried out (too few quarters, no start day, no open on a trade date,
    capital wiped out) raises ``StrategyRunError``.
    """
    scenario = single_scenario(spark, start, end, capital, managers_m, stocks_n, cost_rate)
    p = Pipeline(spark, data_dir, scenarios=scenario, strict=True)
    cmp = p.compare_to_benchmark
    if out_dir:
        sinks.write_csv(cmp, _out(out_dir, "default_strategy_comparison"))
    return cmp

