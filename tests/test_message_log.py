"""Message-log and frame jobs against plain-Python passes over the same rows."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict

from tests.conftest import data_root
from tests.test_frames import reference_check
from tradestream.plans import common, feed_jobs, log_jobs
from tradestream.sources.avro import decode_envelope_bytes

UTC = dt.timezone.utc


def _utc(ts):
    return ts.replace(tzinfo=UTC) if ts.tzinfo is None else ts.astimezone(UTC)


def _decoded(spark, root):
    out = []
    for r in common.messages(spark, root).collect():
        out.append((r.topic_partition, r.msg_offset, _utc(r.broker_ts), bytes(r.value), decode_envelope_bytes(bytes(r.value))))
    return out


def test_last_write_per_key_in_log_order(spark, root):
    best = {}
    for tp, off, broker, _, d in _decoded(spark, root):
        if not d["ok"]:
            continue
        for pos, t in enumerate(d["data"]):
            key = (t["s"], t["t"])
            order = (broker, tp, off, pos)
            if key not in best or order > best[key][0]:
                best[key] = (order, t)
    got = {
        (r.symbol, int(_utc(r.trade_ts).timestamp() * 1000 + 0.5)): r
        for r in log_jobs.latest_per_key_job(spark, root).collect()
    }
    assert got.keys() == best.keys()
    for key, ((_, tp, off, pos), t) in best.items():
        r = got[key]
        assert (r.topic_partition, r.msg_offset, r.pos) == (tp, off, pos)
        assert (r.price, r.volume, r.trade_conditions) == (t["p"], t["v"], t["c"])


def test_decode_errors_and_throughput(spark, root):
    rows = _decoded(spark, root)
    per_part = defaultdict(lambda: [0, 0, 0, None])
    per_minute = defaultdict(lambda: [0, 0, 0])
    for tp, off, broker, raw, d in rows:
        p = per_part[tp]
        p[0] += 1
        m = per_minute[(tp, broker.replace(second=0, microsecond=0))]
        m[0] += 1
        if d["ok"]:
            m[1] += len(d["data"])
        else:
            p[1] += 1
            p[2] += len(raw) == 0
            p[3] = off if p[3] is None else min(p[3], off)
            m[2] += 1
    got = {r.topic_partition: [r.records, r.corrupt, r.empty_values, r.first_corrupt_offset]
           for r in log_jobs.message_decode_errors_job(spark, root).collect()}
    assert got == dict(per_part)
    got_minutes = {(r.topic_partition, _utc(r.minute)): [r.records, r.trades, r.corrupt]
                   for r in log_jobs.message_throughput_per_minute_job(spark, root).collect()}
    assert got_minutes == dict(per_minute)


def test_stamps_are_stable_and_unique(spark, root):
    first = {(r.topic_partition, r.msg_offset, r.pos): (r.uuid, r.ingestion_ts) for r in log_jobs.stamp_trades_job(spark, root).collect()}
    again = {(r.topic_partition, r.msg_offset, r.pos): (r.uuid, r.ingestion_ts) for r in log_jobs.stamp_trades_job(spark, root).collect()}
    assert first == again
    ids = [u for u, _ in first.values()]
    assert len(set(ids)) == len(ids)
    assert all(re.fullmatch(r"[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}", u) for u in ids)
    assert {_utc(ts) for _, ts in first.values()} == {dt.datetime(2025, 6, 5, tzinfo=UTC)}


def test_normalized_frames_and_reject_counts(spark):
    root = data_root("odd")
    frames = {}
    for r in common.frames(spark, root).collect():
        frames[r.frame_id] = (r.frame, _utc(r.received_at))
    want_trades = {}
    want_rejects = Counter()
    for fid, (text, received) in frames.items():
        reason, _, rows = reference_check(text)
        if reason is not None:
            want_rejects[(received.replace(minute=0, second=0, microsecond=0), reason)] += 1
            continue
        for pos, (c, p, s, t, v) in enumerate(rows):
            want_trades[(fid, pos)] = (s, t, p, v, c)
    got = {
        (r.frame_id, r.pos): (r.symbol, round(_utc(r.trade_ts).timestamp() * 1000), r.price, r.volume, r.trade_conditions)
        for r in feed_jobs.normalize_trades_job(spark, root).collect()
    }
    assert got == want_trades
    got_rejects = {(_utc(r.hour), r.reject_reason): r.frames for r in feed_jobs.frame_reject_report_job(spark, root).collect()}
    assert got_rejects == dict(want_rejects)


def test_merge_job_keys_are_the_union_of_both_inputs(spark):
    root = data_root("sf0.001")
    stored = {(r.symbol, _utc(r.trade_ts)) for r in common.writes(spark, root).select("symbol", "trade_ts").collect()}
    incoming = {}
    for tp, off, broker, _, d in _decoded(spark, root):
        if d["ok"]:
            for pos, t in enumerate(d["data"]):
                key = (t["s"], dt.datetime.fromtimestamp(t["t"] / 1000, tz=UTC))
                order = (broker, tp, off, pos)
                if key not in incoming or order > incoming[key][0]:
                    incoming[key] = (order, t)
    merged = {(r.symbol, _utc(r.trade_ts)): r for r in log_jobs.trade_upsert_merge_job(spark, root).collect()}
    assert merged.keys() == stored | incoming.keys()
    for key, r in merged.items():
        assert r.from_log == (key in incoming)
        if key in incoming:
            t = incoming[key][1]
            assert (r.price, r.volume, r.trade_conditions) == (t["p"], t["v"], t["c"])


def test_trade_table_freshness(spark, root):
    newest_log = {}
    for _, _, _, _, d in _decoded(spark, root):
        if d["ok"]:
            for t in d["data"]:
                newest_log[t["s"]] = max(newest_log.get(t["s"], t["t"]), t["t"])
    newest_table = {}
    for r in common.writes(spark, root).select("symbol", "trade_ts").collect():
        ms = round(_utc(r.trade_ts).timestamp() * 1000)
        newest_table[r.symbol] = max(newest_table.get(r.symbol, ms), ms)
    got = {r.symbol: r for r in log_jobs.trade_table_freshness_job(spark, root).collect()}
    assert got.keys() == newest_log.keys() | newest_table.keys()
    for s, r in got.items():
        if s in newest_log and s in newest_table:
            assert abs(r.lag_seconds - (newest_log[s] - newest_table[s]) / 1000) < 1e-6
        else:
            assert r.lag_seconds is None


def test_producer_messages_carry_exactly_the_parsed_frames(spark):
    from tradestream.plans import stream_jobs

    root = data_root("odd")
    texts = {r.frame_id: r.frame for r in common.frames(spark, root).collect()}
    published = {r.frame_id: bytes(r.value) for r in stream_jobs.frames_to_message_log_job(spark, root).collect()}
    expected = {}
    for fid, text in texts.items():
        reason, _, rows = reference_check(text)
        if reason is None:
            expected[fid] = rows
    assert published.keys() == expected.keys()
    for fid, raw in published.items():
        d = decode_envelope_bytes(raw)
        assert d["ok"]
        assert [(t["c"], t["p"], t["s"], t["t"], t["v"]) for t in d["data"]] == expected[fid], fid
