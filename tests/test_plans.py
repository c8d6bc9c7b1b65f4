"""Physical plans: filters reach the scan, columns are pruned, no row-at-a-time Python."""

from __future__ import annotations

import contextlib
import io

import pytest

from tradestream.plans import feed_jobs, log_jobs, serving_jobs, store_jobs, symbol_jobs

# Jobs that only plan (the streaming and table-writing jobs run when called).
_WRITING = {"trade_table_compaction_job", "symbol_catalogue_refresh_job", "trade_upsert_merge_job"}
_JOBS = [
    (m.__name__.rsplit(".", 1)[-1], name)
    for m in (store_jobs, symbol_jobs, serving_jobs, log_jobs, feed_jobs)
    for name in dir(m)
    if name.endswith("_job") and name not in _WRITING
]
_MODULES = {m.__name__.rsplit(".", 1)[-1]: m for m in (store_jobs, symbol_jobs, serving_jobs, log_jobs, feed_jobs)}


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("module,name", _JOBS)
def test_no_row_at_a_time_python(spark, root, module, name):
    text = plan_text(getattr(_MODULES[module], name)(spark, root))
    assert "BatchEvalPython" not in text


def test_symbol_filter_and_pruning_reach_the_scan(spark, root):
    text = plan_text(serving_jobs.price_series_job(spark, root))
    assert "EqualTo(symbol,VALDEX:QRVUSD)" in text
    scan = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert scan and all("trade_conditions" not in line and "uuid" not in line for line in scan)


def test_time_filter_reaches_the_scan(spark, root):
    text = plan_text(serving_jobs.recent_trades_job(spark, root))
    assert "GreaterThanOrEqual(trade_ts" in text


def test_dimension_joins_are_broadcast(spark, root):
    text = plan_text(symbol_jobs.subscribed_trades_job(spark, root))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_running_mean_combines_before_the_shuffle(spark, root):
    text = plan_text(store_jobs.running_average_job(spark, root))
    assert "SortAggregate" not in text
    assert text.count("HashAggregate") >= 4


def test_key_range_passes_below_compaction(spark, root):
    text = plan_text(store_jobs.top_symbols_by_notional_job(spark, root))
    assert "GreaterThanOrEqual(trade_ts" in text and "LessThanOrEqual(trade_ts" in text


def test_dashboard_range_compacts_only_keys_written_in_range(spark, root):
    text = plan_text(serving_jobs.dashboard_range_job(spark, root))
    assert "LeftSemi" in text and "GreaterThanOrEqual(ingestion_ts" in text
