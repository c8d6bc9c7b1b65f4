"""Properties over random small write logs, checked against plain-Python simulations."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.conftest import rows_of_spark
from tradestream.operators.aggregates import average_history, running_average
from tradestream.operators.store import stored_trades
from tradestream.schemas import TRADE_WRITE_SCHEMA
from tradestream.streaming.replay import windowed_means_as_streamed

T0 = dt.datetime(2025, 6, 2, tzinfo=dt.timezone.utc)

# A write: (batch, symbol, seconds after T0, price, volume).
writes_strategy = st.lists(
    st.tuples(
        st.integers(0, 6),
        st.sampled_from(["A", "B", "a", "A "]),
        st.integers(-40, 120),
        st.integers(0, 50).map(float),
        st.integers(0, 5).map(float),
    ),
    min_size=1,
    max_size=40,
)

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _frame(spark, writes):
    rows = [
        (f"u{i}", s, T0 + dt.timedelta(seconds=sec), T0 + dt.timedelta(seconds=200 + b), p, v, None, "trade", b, i)
        for i, (b, s, sec, p, v) in enumerate(writes)
    ]
    return spark.createDataFrame(rows, TRADE_WRITE_SCHEMA)


def _secs(ts):
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    return int((ts - T0).total_seconds())


def simulate_windowed(writes, width=10, delay=10, mode="update"):
    """Run the watermark rule batch by batch, as a micro-batch engine would."""
    windows = defaultdict(list)
    max_seen = None
    for b in sorted({w[0] for w in writes}):
        watermark = None if max_seen is None else max_seen - delay
        for batch, s, sec, p, v in writes:
            if batch != b:
                continue
            start = (sec // width) * width
            if watermark is None or start + width > watermark:
                windows[(s, start)].append(p * v)
        batch_max = max(sec for batch, _, sec, _, _ in writes if batch == b)
        max_seen = batch_max if max_seen is None else max(max_seen, batch_max)
    final = max_seen - delay
    out = {}
    for (s, start), xs in windows.items():
        if mode == "append" and start + width > final:
            continue
        out[(s, start)] = (len(xs), sum(xs) / len(xs))
    return out


@pytest.mark.parametrize("group_size", [2, 17280])
@pytest.mark.parametrize("mode", ["update", "append"])
@SETTINGS
@given(writes=writes_strategy)
def test_windowed_replay_equals_batch_by_batch_simulation(spark, mode, group_size, writes):
    replay = windowed_means_as_streamed(_frame(spark, writes), output_mode=mode, group_size=group_size)
    got = {(r.symbol, _secs(r.window_start)): (r.trades, r.avg_price_x_volume) for r in replay.collect()}
    want = simulate_windowed(writes, mode=mode)
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][0] == want[k][0] and got[k][1] == pytest.approx(want[k][1])


@SETTINGS
@given(writes=writes_strategy)
def test_history_ends_at_running_mean_and_compaction_is_idempotent(spark, writes):
    df = _frame(spark, writes)
    last = {}
    for r in average_history(df).collect():
        if r.symbol not in last or r.batch_id > last[r.symbol][0]:
            last[r.symbol] = (r.batch_id, r.trades, r.avg_price_x_volume)
    means = {r.symbol: (r.trades, r.avg_price_x_volume) for r in running_average(df).collect()}
    assert {s: v[1] for s, v in last.items()} == {s: v[0] for s, v in means.items()}
    for s in means:
        assert last[s][2] == pytest.approx(means[s][1])
    once = stored_trades(df)
    assert rows_of_spark(stored_trades(once)) == rows_of_spark(once)
