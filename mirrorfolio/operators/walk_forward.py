"""Which managers and holdings a strategy could have chosen without looking ahead.

For every report period the choice is made on its *decision day*, ``REPORTING_LAG_DAYS`` after the
period's end, from the filings and prices known by then. Running all stages anew for each such day
would read holdings and prices once per period. Here all that does not depend on the day (a
report's breadth, a filing's weights, the return of a name between two dates) is computed once, and
only figures per manager and filing are repeated for the days on which they count. There are as
many decision days as report periods, so that table is bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorfolio.functions.columns import safe_divide
from mirrorfolio.operators import eligibility, ranking, securities
from mirrorfolio.operators.cohorts import COHORT_HOLDING_COLUMNS
from mirrorfolio.operators.consensus import REPORTING_LAG_DAYS, scenario_cohorts
from mirrorfolio.operators.temporal import calendar_lookup

DECISION = ("decision",)


def decision_days(clean: DataFrame, calendar: DataFrame, lag_days: int = REPORTING_LAG_DAYS) -> DataFrame:
    """Per report period (``decision``): the day ``decided_on`` and the last trading day up to it."""
    days = clean.select(F.col("periodofreport").alias("decision")).distinct().withColumn("decided_on", F.date_add("decision", lag_days))
    lookup = calendar_lookup(calendar, days.select(F.col("decided_on").alias("date")))
    return days.join(lookup.select(F.col("date").alias("decided_on"), F.col("on_or_before").alias("last_day")), "decided_on", "left")


def at_decisions(rows: DataFrame, days: DataFrame, known_on: str) -> DataFrame:
    """Each row once for every decision day on which it was known, with that day's columns."""
    every = days.agg(F.collect_list(F.struct(*days.columns))).scalar()
    return (
        rows.withColumn("_day", F.explode(every))
        .where(F.col("_day.decided_on") >= F.col(known_on))
        .select(*rows.columns, *[F.col(f"_day.{c}").alias(c) for c in days.columns])
    )


def eligible_at_decisions(latest: DataFrame, days: DataFrame) -> DataFrame:
    """(decision, cik) of managers that pass the activity screen with the period as its cutoff."""
    known = at_decisions(latest, days, "filing_date")
    stats = eligibility.manager_activity_stats(known, F.col("decision"), DECISION)
    return eligibility.eligible_managers(stats, DECISION, cutoff=F.col("decision"))


def screened_at_decisions(mapped: DataFrame, eligible: DataFrame, days: DataFrame, breadth_limit: float = securities.BREADTH_LIMIT) -> DataFrame:
    """(decision, cik) of eligible managers whose reports known by then pass the breadth screen."""
    known = at_decisions(securities.report_breadth(mapped, "filing_date"), days, "filing_date").join(eligible, ["decision", "cik"], "left_semi")
    return securities.mean_breadth(known, breadth_limit, DECISION).where("kept").select("decision", "cik")


def returns_at_decisions(positions: DataFrame, calendar: DataFrame, adjusted: DataFrame, days: DataFrame, managers: DataFrame) -> DataFrame:
    """Period returns of each decision day's ``managers`` as they stood on that day.

    A holding period ends where the next filing known by then takes over, else on the last trading
    day. Names count as priced once both of their bars are known.
    """
    end = F.when(F.col("next_start") <= F.col("decided_on"), F.col("next_start")).otherwise(F.col("last_day"))
    periods = (
        at_decisions(ranking.period_starts(positions, calendar), days, "holding_period_start")
        .join(managers, ["decision", "cik"], "left_semi")
        .withColumn("holding_period_end", end)
        .where(F.col("holding_period_end") > F.col("holding_period_start"))
    )
    ends = [*ranking.PERIOD_KEY, "holding_period_end"]
    names = ranking.name_returns(periods.select(*ends, "holding_period_start").distinct(), positions, adjusted)
    sums = names.where("priced").groupBy(*ends, "known_on").agg(F.sum("weight").alias("weight"), F.sum(F.col("weight") * F.col("ret")).alias("gain"))
    known = F.col("known_on") <= F.col("decided_on")
    return (
        periods.join(sums, ends, "left")
        .groupBy("decision", *ends, "holding_period_start")
        .agg(F.coalesce(F.sum(F.when(known, F.col("weight"))), F.lit(0.0)).alias("priced_weight"), F.sum(F.when(known, F.col("gain"))).alias("gain"))
        .withColumn("period_return", safe_divide("gain", "priced_weight"))
    )


def leaderboard_at_decisions(returns: DataFrame, min_periods: int = ranking.MIN_VALID_PERIODS) -> DataFrame:
    """The leaderboard of each decision day."""
    return ranking.manager_leaderboard(ranking.manager_performance(returns, DECISION), min_periods, DECISION)


def known_cohort_holdings(mapped: DataFrame, leaderboard: DataFrame, scenarios: DataFrame, lag_days: int = REPORTING_LAG_DAYS) -> DataFrame:
    """US-listed holdings that each period's best managers had reported for it by its decision day."""
    cohorts = scenario_cohorts(leaderboard, scenarios, DECISION).withColumnRenamed("decision", "periodofreport")
    filed = F.col("filing_date") <= F.date_add("periodofreport", lag_days)
    return mapped.where((F.col("exch_code") == "US") & filed).join(cohorts, ["periodofreport", "cik"]).select("cohort_size", *COHORT_HOLDING_COLUMNS)


def daily_portfolio(strategy: DataFrame, scenarios: DataFrame, holdings: DataFrame) -> DataFrame:
    """Daily rows of a strategy run with the number of managers behind each quarter's choice."""
    managers = holdings.groupBy(F.col("cohort_size").alias("managers_m"), F.col("periodofreport").alias("quarter")).agg(F.countDistinct("cik").alias("n_managers"))
    per_scenario = scenarios.select("scenario_id", "managers_m").join(managers, "managers_m")
    return strategy.join(per_scenario, ["scenario_id", "quarter"]).select(
        "scenario_id", "date", "quarter", "trade_date", "n_managers", "tickers", "portfolio_value", "daily_return", "cum_return", "transaction_cost")
