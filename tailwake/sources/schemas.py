"""Schema definitions for the input tables and stored scenario results."""

_FACTORS_SCHEMA = (
    "market_shock double, rate_shock double, vol_shock double, sector_shock_idx int, "
    "credit_spread_shock double, momentum_factor double"
)

# Schema of a topic message as received by consumers.
ENVELOPE_SCHEMA = "msg_offset bigint, partition_id bigint, topic string, msg_value binary, broker_ts timestamp"

TABLE_SCHEMAS = {
    "instruments": (
        "instrument_id bigint, sector string, asset_class string, weight double, "
        "annual_return double, annual_volatility double, dividend_yield double, beta double, "
        "credit_rating_score int"
    ),
    "market_history": f"trade_date date, {_FACTORS_SCHEMA}",
    "stress_shocks": f"stress_name string, time_step bigint, {_FACTORS_SCHEMA}",
    "scenarios": "scenario_id bigint, scenario_set string",
    "shocks": f"scenario_id bigint, time_step bigint, {_FACTORS_SCHEMA}",
    "shock_revisions": (
        f"revision_id bigint, scenario_id bigint, time_step bigint, {_FACTORS_SCHEMA}, withdrawn boolean"
    ),
    "holdings": "holding_id bigint, portfolio_id bigint, instrument_id bigint, weight double",
    "booked_returns": (
        "booking_id bigint, portfolio_id bigint, trade_date date, daily_return double"
    ),
    "return_paths": "book string, path_id bigint, time_step bigint, daily_return double",
    "shipment_events": (
        "event_id bigint, shipment_id string, order_id string, carrier string, status string, "
        "origin string, destination string, weight_kg double, estimated_delivery timestamp, "
        "event_ts timestamp"
    ),
    "shipment_messages": ENVELOPE_SCHEMA,
    "orders": "o_orderkey bigint, o_custkey bigint, o_orderpriority string",
}

RESULT_METRICS = (
    "avg_daily_return",
    "daily_vol",
    "worst_day",
    "best_day",
    "total_tail_pnl",
    "avg_cross_section_vol",
    "cumulative_return",
    "annualized_return",
    "annualized_vol",
    "sharpe_ratio",
)
RESULTS_SCHEMA = "scenario_id bigint, n_steps bigint, " + ", ".join(
    f"{metric} double" for metric in RESULT_METRICS
)
