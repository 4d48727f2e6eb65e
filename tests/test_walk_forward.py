"""Choices of all decision days at once equal the whole pipeline run on each day's known rows alone."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from compare import diff_rows, normalized_rows
from mirrorfolio.plans.pipeline import Pipeline


@pytest.fixture(scope="module")
def run(spark, data_root):
    return Pipeline(spark, os.path.join(data_root, "sf0.1"))


@pytest.mark.parametrize("period", [dt.date(2019, 6, 30), dt.date(2023, 9, 30)])
def test_one_day_equals_a_run_on_what_was_known(spark, run, period):
    day = period + dt.timedelta(days=47)
    alone = Pipeline(spark, run.data_dir, activity_cutoff=period, backtest_end=day, stages={
        "clean_holdings": run.clean_holdings.where(F.col("filing_date") <= F.lit(day)),
        "price_history": run.price_history.where(F.col("date") <= F.lit(day)),
    })
    got = normalized_rows(run.leaderboard_at_decisions.where(F.col("decision") == F.lit(period)).drop("decision").collect())
    want = normalized_rows(alone.manager_leaderboard.collect())
    assert len(want) > 1 and not diff_rows(got, want)
    size = run.scenarios.agg(F.max("managers_m")).first()[0]
    best = alone.manager_leaderboard.where(F.col("rank") <= size).select("cik")
    held = alone.screened_holdings.where((F.col("periodofreport") == F.lit(period)) & (F.col("exch_code") == "US")).join(best, "cik", "left_semi")
    known = run.known_cohort_holdings.where((F.col("periodofreport") == F.lit(period)) & (F.col("cohort_size") == size))
    columns = ["cik", "cusip", "ticker", "value", "equity_weight"]
    want = normalized_rows(held.select(*columns).collect())
    assert want and not diff_rows(normalized_rows(known.select(*columns).collect()), want)
