"""Runs the strategy operators on small hand-built holdings, prices and scenarios."""

from __future__ import annotations

from mirrorfolio.operators import consensus, portfolio
from mirrorfolio.session import materialize

SCENARIO_SCHEMA = ("scenario_id bigint, start_date date, end_date date, initial_capital double, managers_m int, "
                   "stocks_n int, cost_rate double")
HOLDINGS_SCHEMA = "cohort_size int, cik string, periodofreport date, ticker string, equity_weight double"
HISTORY_SCHEMA = ("date date, ticker string, adj_close double, volume double, open double, high double, low double, "
                  "close double, year int")


def run_strategy(scenarios, holdings, history) -> dict:
    """Every strategy stage for the given inputs, by name."""
    periods = consensus.periods_with_lookback(scenarios, holdings)
    weights = consensus.consensus_weights(scenarios, holdings, periods)
    top = consensus.top_stocks_per_quarter(scenarios, weights)
    picks = materialize(consensus.quarterly_picks(top, history))
    daily = materialize(portfolio.picked_daily_bars(picks, history))
    candidates = portfolio.schedule_candidates(scenarios, picks, history)
    schedule = materialize(portfolio.rebalance_schedule(candidates))
    members = materialize(portfolio.quarter_members(schedule, daily))
    ledger = materialize(portfolio.rebalance_ledger(scenarios, schedule, members, picks, daily))
    nav = materialize(portfolio.daily_nav(schedule, members, ledger, picks, daily))
    return {
        "top": top, "picks": picks, "schedule": schedule, "members": members,
        "trades": portfolio.rebalance_trades(members), "ledger": ledger,
        "failures": portfolio.schedule_failures(scenarios, candidates, schedule),
        "strategy": portfolio.strategy_daily(nav, schedule, ledger),
        "profit": portfolio.profit_attribution(schedule, members, ledger, nav, daily),
        "filled": portfolio.forward_fill_prices(picks, history),
    }
