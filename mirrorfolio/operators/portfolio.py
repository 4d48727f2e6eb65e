"""The equal-weight consensus strategy: schedule, trades, ledger and daily value, per scenario.

Each traded quarter buys its picks in equal dollar amounts at the adjusted open of its trade
date and holds them until the next trade date. Every dollar figure of a quarter is proportional
to the capital carried in from the previous quarter, so the quarter-by-quarter simulation reduces
to per-quarter factors and a running product:

    x(q,t) = O(q,t) / (N[q-1] * O(q-1,t))     for t held in q-1 with valid opens at both dates, else 0
    g[q]   = sum_t x(q,t)                      (1 when nothing was held)
    u[q]   = sum_t | [t in S_q] * g[q] / N[q] - x(q,t) |
    A[q]   = capital * prod_{k <= q} (g[k] - cost_rate * u[k])   capital after trading cost

``O(q,t)`` is the adjusted open of ``t`` on the trade date of ``q`` and ``N[q]`` the number of
picks. Shares are ``A[q] / (N[q] * O(q,t))`` and the daily value is their sum at the forward-filled
adjusted close. All windows are per scenario (quarters or days of one run) or per scenario and
ticker, each bounded by the length of the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mirrorfolio.functions.columns import safe_divide
from mirrorfolio.operators.consensus import adjusted_open
from mirrorfolio.operators.temporal import asof_backward

FEWER_THAN_TWO_QUARTERS = "fewer than two quarters to trade"
NO_START_DAY = "no trading day on or after the start date"
NO_QUARTER_IN_RANGE = "no quarter left to trade within the date range"
NO_OPEN_ON_TRADE_DATE = "no adjusted open on a trade date"
# Capital after a rebalance at or below zero: trading costs exceed what the drifted portfolio is
# worth, which includes a quarter where no held name has a valid open on the new trade date.
CAPITAL_WIPED_OUT = "capital at or below zero after rebalancing"


class StrategyRunError(ValueError):
    """A scenario cannot be run (too few quarters, no start day, no open, or capital wiped out)."""


def _valid(c):
    return F.coalesce(F.col(c) > 0, F.lit(False))


def picked_daily_bars(picks: DataFrame, history: DataFrame) -> DataFrame:
    """Adjusted open and close of every ticker that any scenario picked, one row per ticker and date."""
    bars = history.select("ticker", "date", adjusted_open().alias("adj_open"), "adj_close")
    return bars.join(picks.select("ticker").distinct(), "ticker", "left_semi")


def _grid_dates(picks: DataFrame, daily: DataFrame) -> DataFrame:
    """Per scenario, the dates on which at least one picked ticker has an adjusted close.

    The picks join where the bars lie; what is shuffled is each task's distinct scenario dates.
    """
    tickers = picks.select("scenario_id", "ticker").distinct()
    return daily.where(F.col("adj_close").isNotNull()).select("ticker", "date").join(tickers, "ticker").select("scenario_id", "date").distinct()


def forward_fill_prices(picks: DataFrame, history: DataFrame) -> DataFrame:
    """Date grid of each scenario's picked tickers with that day's adjusted open (never filled) and the
    forward-filled adjusted close (unlimited, null before the first close).

    The grid is each grid date expanded to the scenario's ticker list, which is bounded by picks
    per quarter times quarters.
    """
    daily = picked_daily_bars(picks, history)
    lists = picks.groupBy("scenario_id").agg(F.collect_set("ticker").alias("_tickers"))
    grid = _grid_dates(picks, daily).join(lists, "scenario_id").select("scenario_id", F.explode("_tickers").alias("ticker"), "date")
    running = Window.partitionBy("scenario_id", "ticker").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        grid.join(daily, ["ticker", "date"], "left")
        .select("scenario_id", "ticker", "date", "adj_open",
                F.last("adj_close", ignorenulls=True).over(running).alias("filled_adj_close"))
    )


def schedule_candidates(scenarios: DataFrame, picks: DataFrame, history: DataFrame) -> DataFrame:
    """Per scenario, the quarters that may trade, in the order of their trade dates, before clipping
    at the end date; carries the per-scenario failure reason, if any.

    A quarter trades on the earliest trade date of its picks. A quarter that a later one trades
    before is left out, so trade dates never run backwards. Of the quarters that trade before the
    start only the latest stays, moved to the first day with a bar of any pick from the start on.
    """
    quarters = picks.groupBy("scenario_id", F.col("periodofreport").alias("quarter")).agg(
        F.min("trade_date").alias("_td"),
        F.sort_array(F.collect_list("ticker")).alias("tickers"),
        F.count(F.lit(1)).cast("int").alias("n_names"),
    )
    s = scenarios.select("scenario_id", "start_date", "end_date")
    tickers = picks.select("scenario_id", "ticker").distinct().join(s, "scenario_id")
    snapped = (
        tickers.join(history.select("ticker", "date"), "ticker")
        .where(F.col("date") >= F.col("start_date"))
        .groupBy("scenario_id").agg(F.min("date").alias("_snapped"))
    )
    whole = Window.partitionBy("scenario_id")
    later = whole.orderBy("quarter").rowsBetween(1, Window.unboundedFollowing)
    before_start = F.col("_td") < F.col("start_date")
    failure = (
        F.when(F.col("_n_quarters") < 2, F.lit(FEWER_THAN_TWO_QUARTERS))
        .when(F.col("_last_before").isNotNull() & F.col("_snapped").isNull(), F.lit(NO_START_DAY))
    )
    return (
        quarters.join(s, "scenario_id").join(snapped, "scenario_id", "left")
        .withColumn("_n_quarters", F.count(F.lit(1)).over(whole))
        .withColumn("_next_td", F.min("_td").over(later))
        .where(F.col("_next_td").isNull() | (F.col("_td") <= F.col("_next_td")))
        .withColumn("_last_before", F.max(F.when(before_start, F.col("quarter"))).over(whole))
        .where(~before_start | (F.col("quarter") == F.col("_last_before")))
        .withColumn("trade_date", F.when(before_start, F.col("_snapped")).otherwise(F.col("_td")))
        .withColumn("failure", failure)
        .select("scenario_id", "quarter", "trade_date", "tickers", "n_names", "start_date", "end_date", "failure")
    )


def rebalance_schedule(candidates: DataFrame) -> DataFrame:
    """One trade date and exclusive end per traded quarter, clipped to the scenario's range.

    Quarters trading after the end drop; each period ends at the next trade date and the last one
    at end + 1 day, except that when the last quarter trades exactly on the end date it is not
    traded at all. Failed scenarios keep their failure reason for the caller to act on.
    """
    whole = Window.partitionBy("scenario_id")
    ordered = Window.partitionBy("scenario_id").orderBy("quarter")
    last_td = F.max_by("trade_date", "quarter").over(whole)
    kept = (
        candidates.withColumn("_last_td", last_td)
        .withColumn("_last_quarter", F.max("quarter").over(whole))
        .where(F.col("trade_date") <= F.col("end_date"))
        .withColumn("next_trade_date", F.coalesce(F.lead("trade_date").over(ordered), F.date_add("end_date", 1)))
        .where(~((F.col("_last_td") == F.col("end_date")) & (F.col("quarter") == F.col("_last_quarter"))))
    )
    return kept.select(
        "scenario_id", "quarter", "trade_date", "next_trade_date",
        F.concat_ws(" to ", F.col("trade_date").cast("string"), F.col("next_trade_date").cast("string")).alias("holding_period"),
        "tickers", "n_names", "failure",
    )


def schedule_failures(scenarios: DataFrame, candidates: DataFrame, schedule: DataFrame) -> DataFrame:
    """Per scenario, the reason it cannot be scheduled (null when it can)."""
    cand = candidates.groupBy("scenario_id").agg(F.first("failure", ignorenulls=True).alias("_f"))
    traded = schedule.groupBy("scenario_id").agg(F.count(F.lit(1)).alias("_n"))
    return (
        scenarios.select("scenario_id").join(cand, "scenario_id", "left").join(traded, "scenario_id", "left")
        .select("scenario_id", F.coalesce(
            "_f", F.when(F.col("_n").isNull(), F.lit(NO_QUARTER_IN_RANGE))).alias("failure"))
    )


def quarter_members(schedule: DataFrame, daily: DataFrame) -> DataFrame:
    """Per traded quarter, one row per name held before or picked now, with both adjusted opens.

    ``in_prev``/``in_curr`` mark membership in the previous and current pick lists; ``prev_open``
    and ``curr_open`` are the names' adjusted opens on the previous and current trade dates.
    """
    ordered = Window.partitionBy("scenario_id").orderBy("quarter")
    s = schedule.select(
        "scenario_id", "quarter", "trade_date", "tickers", "n_names",
        F.lag("tickers").over(ordered).alias("prev_tickers"),
        F.lag("n_names").over(ordered).alias("prev_n_names"),
        F.lag("trade_date").over(ordered).alias("prev_trade_date"),
    )
    prev = F.coalesce(F.col("prev_tickers"), F.array().cast("array<string>"))
    rows = s.select(
        "scenario_id", "quarter", "trade_date", "n_names", "prev_n_names", "prev_trade_date",
        F.explode(F.array_union(prev, F.col("tickers"))).alias("ticker"),
        "tickers", "prev_tickers",
    ).select(
        "scenario_id", "quarter", "trade_date", "n_names", "prev_n_names", "prev_trade_date", "ticker",
        F.array_contains("tickers", F.col("ticker")).alias("in_curr"),
        F.coalesce(F.array_contains("prev_tickers", F.col("ticker")), F.lit(False)).alias("in_prev"),
    )
    curr = daily.select("ticker", F.col("date").alias("trade_date"), F.col("adj_open").alias("curr_open"))
    prev_o = daily.select("ticker", F.col("date").alias("prev_trade_date"), F.col("adj_open").alias("prev_open"))
    return (
        rows.join(curr, ["ticker", "trade_date"], "left")
        .join(prev_o, ["ticker", "prev_trade_date"], "left")
    )


def _with_drift(members: DataFrame) -> DataFrame:
    """Adds the drifted weight ``x`` of each name and the quarter's growth factor ``g``."""
    held = F.col("in_prev") & _valid("prev_open")
    x = F.when(held & _valid("curr_open"), F.col("curr_open") / (F.col("prev_n_names") * F.col("prev_open"))).otherwise(0.0)
    quarter = Window.partitionBy("scenario_id", "quarter")
    g = F.when(F.max(held.cast("int")).over(quarter) == 1, F.sum("x").over(quarter)).otherwise(1.0)
    return members.withColumn("x", x).withColumn("g", g)


def rebalance_trades(members: DataFrame) -> DataFrame:
    """Per rebalance and name: drifted current weight, equal-weight target and the trade between them."""
    m = _with_drift(members)
    current = safe_divide("x", "g")
    target = F.when(F.col("in_curr"), 1.0 / F.col("n_names")).otherwise(0.0)
    return m.select("scenario_id", "quarter", "ticker", current.alias("current_weight"), target.alias("target_weight"),
                    F.abs(target - current).alias("trade"))


def membership_changes(members: DataFrame) -> DataFrame:
    """Per rebalance, names that leave (exit), enter (entry) or stay in the portfolio."""
    change = F.when(F.col("in_prev") & F.col("in_curr"), "stay").when(F.col("in_curr"), "entry").otherwise("exit")
    return members.select("scenario_id", "quarter", "ticker", change.alias("change"))


def rebalance_ledger(scenarios: DataFrame, schedule: DataFrame, members: DataFrame, picks: DataFrame, daily: DataFrame) -> DataFrame:
    """Per traded quarter: capital before and after cost, turnover, cost, cost drag and unpriced picks,
    with a failure reason when the trade date has no open at all or the capital is wiped out."""
    m = _with_drift(members)
    gap = F.abs(F.when(F.col("in_curr"), F.col("g") / F.col("n_names")).otherwise(0.0) - F.col("x"))
    per_quarter = m.groupBy("scenario_id", "quarter").agg(
        F.first("g").alias("g"),
        F.sum(gap).alias("u"),
        F.count_if(F.col("in_curr") & ~_valid("curr_open")).cast("int").alias("n_unpriced"),
    )
    opens = daily.where(_valid("adj_open")).select("ticker", F.col("date").alias("trade_date"))
    open_days = (
        schedule.select("scenario_id", "trade_date").join(picks.select("scenario_id", "ticker").distinct(), "scenario_id")
        .join(opens, ["ticker", "trade_date"], "left_semi")
        .select("scenario_id", "trade_date").distinct().withColumn("_has_open", F.lit(True))
    )
    s = scenarios.select("scenario_id", "initial_capital", "cost_rate")
    ordered = Window.partitionBy("scenario_id").orderBy("quarter")
    upto = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    factor = F.col("g") - F.col("cost_rate") * F.col("u")
    led = (
        schedule.select("scenario_id", "quarter", "trade_date", "failure")
        .join(per_quarter, ["scenario_id", "quarter"])
        .join(open_days, ["scenario_id", "trade_date"], "left")
        .join(s, "scenario_id")
        .withColumn("_factor", factor)
        .withColumn("capital_after", F.col("initial_capital") * F.product("_factor").over(upto))
        .withColumn("_carried", F.col("initial_capital") * F.coalesce(F.product("_factor").over(before), F.lit(1.0)))
    )
    step_failure = (
        F.when(F.col("_has_open").isNull(), F.lit(NO_OPEN_ON_TRADE_DATE))
        .when(F.col("capital_after") <= 0, F.lit(CAPITAL_WIPED_OUT))
    )
    turnover = F.col("_carried") * F.col("u")
    return led.select(
        "scenario_id", "quarter", "trade_date",
        (F.col("_carried") * F.col("g")).alias("capital_before"),
        turnover.alias("turnover"),
        (F.col("cost_rate") * turnover).alias("transaction_cost"),
        "capital_after",
        safe_divide(F.col("cost_rate") * F.col("u"), "g").alias("cost_drag"),
        "n_unpriced",
        F.coalesce("failure", F.first(step_failure, ignorenulls=True).over(
            ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))).alias("failure"),
    )


def daily_nav(schedule: DataFrame, members: DataFrame, ledger: DataFrame, picks: DataFrame, daily: DataFrame) -> DataFrame:
    """Daily value of each scenario's portfolio at the forward-filled adjusted close.

    Each quarter's days (trade date up to the exclusive next trade date) are generated from the
    schedule and kept where the scenario's price grid has a date; a held name contributes
    shares times its last adjusted close on or before the day.
    """
    capital = ledger.select("scenario_id", "quarter", "capital_after")
    positions = (
        members.where("in_curr").join(capital, ["scenario_id", "quarter"])
        .select("scenario_id", "quarter", "ticker",
                F.when(_valid("curr_open"), F.col("capital_after") / (F.col("n_names") * F.col("curr_open"))).otherwise(0.0).alias("shares"))
    )
    in_period = F.when(F.col("next_trade_date") > F.col("trade_date"),
                       F.sequence("trade_date", F.date_sub("next_trade_date", 1)))
    days = (
        schedule.select("scenario_id", "quarter", F.explode(in_period).alias("date"))
        .join(_grid_dates(picks, daily), ["scenario_id", "date"], "left_semi")
    )
    held = days.join(positions, ["scenario_id", "quarter"])
    closes = asof_backward(held.select("ticker", "date"), daily, "ticker", "date", "date", "adj_close")
    valued = held.join(closes, ["ticker", "date"], "left")
    return valued.groupBy("scenario_id", "date", "quarter").agg(
        F.sum(F.col("shares") * F.coalesce("adj_close", F.lit(0.0))).alias("portfolio_value"))


def profit_attribution(schedule: DataFrame, members: DataFrame, ledger: DataFrame, nav: DataFrame, daily: DataFrame) -> DataFrame:
    """What each name earned or lost in each traded quarter.

    A name gets an equal part of the capital and leaves at its adjusted open on the next trade
    date; in the last quarter it is valued at its last adjusted close on the run's last day. Names
    without a price at either end are worth nothing then. A quarter that could buy none of its
    names keeps its capital.
    """
    ordered = Window.partitionBy("scenario_id").orderBy("quarter")
    quarters = schedule.select("scenario_id", "quarter", F.lead("quarter").over(ordered).alias("next_quarter"))
    sold = members.where("in_prev").select("scenario_id", F.col("quarter").alias("next_quarter"), "ticker",
                                           F.when(_valid("curr_open"), F.col("curr_open")).alias("exit_open"))
    bought = (
        members.where("in_curr").select("scenario_id", "quarter", "ticker", "n_names", "curr_open")
        .join(quarters, ["scenario_id", "quarter"])
        .join(ledger.select("scenario_id", "quarter", "capital_after"), ["scenario_id", "quarter"])
    )
    last_day = nav.groupBy("scenario_id").agg(F.max("date").alias("date"))
    left = bought.where("next_quarter is null").join(last_day, "scenario_id").select("scenario_id", "quarter", "ticker", "date")
    closes = asof_backward(left, daily, "ticker", "date", "date", "adj_close")
    left = left.join(closes, ["ticker", "date"]).select("scenario_id", "quarter", "ticker", "adj_close")
    none_bought = ~F.max(_valid("curr_open")).over(Window.partitionBy("scenario_id", "quarter"))
    growth = F.when(_valid("curr_open"), F.coalesce("exit_open", "adj_close", F.lit(0.0)) / F.col("curr_open")).otherwise(0.0)
    return (
        bought.join(sold, ["scenario_id", "next_quarter", "ticker"], "left")
        .join(left, ["scenario_id", "quarter", "ticker"], "left")
        .withColumn("allocated", F.col("capital_after") / F.col("n_names"))
        .withColumn("exit_value", F.col("allocated") * F.when(none_bought, 1.0).otherwise(growth))
        .select("scenario_id", "quarter", "ticker", "allocated", "exit_value", (F.col("exit_value") - F.col("allocated")).alias("profit"))
    )


STRATEGY_COLUMNS = ["scenario_id", "date", "quarter", "trade_date", "holding_period", "tickers", "portfolio_value",
                    "daily_return", "cum_return", "quarter_return", "turnover", "transaction_cost", "cost_drag"]


def strategy_daily(nav: DataFrame, schedule: DataFrame, ledger: DataFrame) -> DataFrame:
    """Daily portfolio rows with returns and the quarter's trading figures on its first day."""
    by_day = Window.partitionBy("scenario_id").orderBy("date", "quarter")
    whole_run = by_day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    quarter = Window.partitionBy("scenario_id", "quarter")
    prev = F.lag("portfolio_value").over(by_day)
    first_day = F.col("date") == F.min("date").over(quarter)
    led = ledger.select("scenario_id", "quarter", "turnover", "transaction_cost", "cost_drag", "capital_after")
    joined = nav.join(schedule.select("scenario_id", "quarter", "trade_date", "holding_period", "tickers"),
                      ["scenario_id", "quarter"]).join(led, ["scenario_id", "quarter"])
    return joined.select(
        "scenario_id", "date", "quarter", "trade_date", "holding_period", "tickers", "portfolio_value",
        F.when(prev.isNull(), 0.0).otherwise(F.try_divide(F.col("portfolio_value"), F.when(prev != 0, prev)) - 1).alias("daily_return"),
        (F.try_divide(F.col("portfolio_value"), F.first("portfolio_value").over(whole_run)) - 1).alias("cum_return"),
        (F.try_divide(F.max_by("portfolio_value", "date").over(quarter), F.col("capital_after")) - 1).alias("quarter_return"),
        F.when(first_day, F.col("turnover")).otherwise(0.0).alias("turnover"),
        F.when(first_day, F.col("transaction_cost")).otherwise(0.0).alias("transaction_cost"),
        F.when(first_day, F.col("cost_drag")).otherwise(0.0).alias("cost_drag"),
    )


def run_status(scenarios: DataFrame, schedule_fail: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per scenario: null when the run succeeds, else the reason it fails."""
    led = ledger.groupBy("scenario_id").agg(F.first("failure", ignorenulls=True).alias("_lf"))
    return scenarios.select("scenario_id").join(schedule_fail, "scenario_id", "left").join(led, "scenario_id", "left") \
        .select("scenario_id", F.coalesce("failure", "_lf").alias("failure"))


def raise_on_failure(status: DataFrame) -> None:
    """Stop with an error naming the first failed scenario, if any (looks at one row at most)."""
    failed = status.where(F.col("failure").isNotNull()).orderBy("scenario_id").limit(1).collect()
    if failed:
        raise StrategyRunError(f"scenario {failed[0]['scenario_id']}: {failed[0]['failure']}")
