"""Approximate quantiles and distinct-key estimates stay within their stated error."""

from __future__ import annotations

import bisect
from collections import defaultdict

import pytest

from tradestream.plans import common, store_jobs


def _within_rank(values_sorted, reported, q, n):
    """True when some occurrence of ``reported`` has a rank within 1% of rows of q * n."""
    lo = bisect.bisect_left(values_sorted, reported)
    hi = bisect.bisect_right(values_sorted, reported)
    if lo == hi:
        return False
    target = q * n
    tol = 0.01 * n
    # ranks lo+1 .. hi hold the value (1-based)
    return (lo + 1) - tol <= target + 1 and hi + tol >= target - 1


@pytest.mark.parametrize(
    "job,quantiles,value",
    [
        (store_jobs.ingestion_lag_quantiles_approx_job, {"p50": 0.5, "p95": 0.95, "p99": 0.99}, "lag"),
        (store_jobs.trade_size_quantiles_approx_job, {"p50": 0.5, "p90": 0.9, "p99": 0.99}, "size"),
    ],
)
def test_quantiles_within_one_percent_of_rank(spark, root, job, quantiles, value):
    rows = common.unique_writes(spark, root).collect()
    per_symbol = defaultdict(list)
    for r in rows:
        v = (
            (r.ingestion_ts - r.trade_ts).total_seconds()
            if value == "lag"
            else r.price * r.volume
        )
        per_symbol[r.symbol].append(v)
    for r in job(spark, root).collect():
        vals = sorted(per_symbol[r.symbol])
        assert r.rows == len(vals)
        for name, q in quantiles.items():
            assert _within_rank(vals, getattr(r, name), q, len(vals)), (r.symbol, name)


def test_distinct_keys_within_five_percent(spark, root):
    exact = defaultdict(set)
    writes = defaultdict(int)
    for r in common.writes(spark, root).collect():
        hour = r.trade_ts.replace(minute=0, second=0, microsecond=0)
        exact[hour].add((r.symbol, r.trade_ts))
        writes[hour] += 1
    got = store_jobs.distinct_keys_approx_job(spark, root).collect()
    assert len(got) == len(exact)
    for r in got:
        n = len(exact[r.hour])
        assert r.writes == writes[r.hour]
        assert abs(r.approx_keys - n) <= 0.05 * n, (r.hour, r.approx_keys, n)
