"""Small hand-built cases: key collisions, lookback boundaries, exact symbol matching."""

from __future__ import annotations

import datetime as dt


from tradestream.functions.columns import conditions_text, stable_uuid, with_id
from tradestream.operators.aggregates import running_average
from tradestream.operators.serving import since
from tradestream.operators.store import stored_trades
from tradestream.schemas import TRADE_WRITE_SCHEMA

UTC = dt.timezone.utc


def test_mean_counts_writes_that_lose_their_key(spark):
    t = dt.datetime(2025, 6, 2, 12, 0, 1, tzinfo=UTC)
    rows = [
        ("u1", "A", t, t, 10.0, 1.0, None, "trade", 1, 1),
        ("u2", "A", t, t, 30.0, 1.0, None, "trade", 1, 2),
        ("u3", "A", t + dt.timedelta(milliseconds=1), t, 50.0, 1.0, None, "trade", 1, 3),
    ]
    writes = spark.createDataFrame(rows, TRADE_WRITE_SCHEMA)
    kept = sorted(r.uuid for r in stored_trades(writes).collect())
    assert kept == ["u2", "u3"]
    (mean,) = running_average(writes).collect()
    assert mean.trades == 3 and mean.avg_price_x_volume == 30.0


def test_cutoff_is_cut_to_whole_seconds_and_inclusive(spark):
    base = dt.datetime(2025, 6, 2, tzinfo=UTC)
    times = ["11:59:59.999", "12:00:00.000", "12:00:00.500", "12:05:00.000"]
    rows = [(base.replace(hour=int(x[:2]), minute=int(x[3:5]), second=int(x[6:8]), microsecond=int(x[9:]) * 1000),) for x in times]
    df = spark.createDataFrame(rows, "ts timestamp")
    as_of = dt.datetime(2025, 6, 2, 12, 1, 0, 900000, tzinfo=UTC)
    kept = sorted(r.ts.astimezone(UTC).strftime("%H:%M:%S.%f")[:12] for r in since(df, "ts", as_of, 1).collect())
    assert kept == ["12:00:00.000", "12:00:00.500", "12:05:00.000"]


def test_ids_and_condition_text(spark):
    df = spark.createDataFrame(
        [(0, 1, 2, ["1", None, "12"]), (0, 1, 3, []), (0, 2, 2, None), (0, 1, 2, ['a"b'])],
        "p int, o long, pos int, c array<string>",
    )
    out = df.select(stable_uuid("p", "o", "pos").alias("id"), conditions_text("c").alias("t")).collect()
    assert out[0].id == out[3].id and len({r.id for r in out[:3]}) == 3
    assert all(len(r.id) == 36 and r.id == r.id.lower() for r in out)
    assert [r.t for r in out] == ['["1",null,"12"]', "[]", None, '["a\\"b"]']
    rnd = with_id(df).select("uuid").collect()
    assert len({r.uuid for r in rnd}) == 4


def test_log_order_across_partitions(spark):
    from tradestream.operators.quality import offset_gap_report
    from tradestream.operators.trades import latest_per_log_key

    t = dt.datetime(2025, 6, 2, 12, 0, 0, tzinfo=UTC)
    later = t + dt.timedelta(seconds=1)
    # Trades of one key from two log partitions: broker time decides first,
    # then partition, then offset, then position in the message.
    rows = [
        ("A", t, 1.0, t, 1, 50, 0),
        ("A", t, 2.0, later, 0, 10, 0),
        ("A", t, 3.0, later, 0, 10, 1),
        ("B", t, 4.0, later, 0, 11, 0),
        ("B", t, 5.0, later, 1, 3, 0),
    ]
    df = spark.createDataFrame(
        rows, "symbol string, trade_ts timestamp, price double, broker_ts timestamp, topic_partition int, msg_offset long, pos int"
    )
    got = {r.symbol: r.price for r in latest_per_log_key(df).collect()}
    assert got == {"A": 3.0, "B": 5.0}
    records = df.select("topic_partition", "msg_offset").distinct()
    gaps = {r.topic_partition: (r.min_offset, r.max_offset, r.records, r.missing) for r in offset_gap_report(records).collect()}
    assert gaps == {0: (10, 11, 2, 0), 1: (3, 50, 2, 46)}


def test_exact_mean_does_not_depend_on_partitioning(spark):
    from tests.conftest import data_root
    from tradestream.plans import common

    writes = common.unique_writes(spark, data_root("sf0.01"), "symbol", "price", "volume")
    one = {r.symbol: r.avg_price_x_volume for r in running_average(writes.coalesce(1), exact=True).collect()}
    many = {r.symbol: r.avg_price_x_volume for r in running_average(writes.repartition(13, "uuid"), exact=True).collect()}
    assert one == many
    approx = {r.symbol: r.avg_price_x_volume for r in running_average(writes).collect()}
    assert all(abs(one[k] - approx[k]) <= 1e-9 * max(1.0, abs(approx[k])) for k in approx)
