"""Column-level functions: trade time, notional, ids, clocks and time buckets."""

from tradestream.functions.columns import (
    conditions_text,
    notional,
    stable_uuid,
    symbol_bucket,
    trade_time,
    with_id,
)
from tradestream.functions.time import (
    cutoff,
    lookback_start,
    seconds_between,
    to_utc_timestamp_literal,
    utc_date,
    utc_floor,
)

__all__ = [
    "conditions_text",
    "cutoff",
    "lookback_start",
    "notional",
    "seconds_between",
    "stable_uuid",
    "symbol_bucket",
    "to_utc_timestamp_literal",
    "trade_time",
    "utc_date",
    "utc_floor",
    "with_id",
]
