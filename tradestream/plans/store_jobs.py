"""Jobs over the trade-store write log: means, summaries, bars, grids, sessions and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradestream.functions.columns import conditions_text, notional, symbol_bucket
from tradestream.operators import aggregates as agg
from tradestream.operators import quality
from tradestream.operators.store import stored_trades, without_repeated_emissions
from tradestream.operators.symbols import with_repaired_symbols
from tradestream.operators.timeline import activity_sessions, last_price_grid
from tradestream.plans import common as c
from tradestream.session import new_work_dir
from tradestream.sources.tables import read_current, replace_table
from tradestream.streaming.maintenance import fold_new_batches, read_fold, read_maintained_table, table_changes

WRITE_COLUMNS = [
    "uuid", "symbol", "trade_ts", "ingestion_ts", "price", "volume",
    "trade_conditions", "type", "batch_id", "write_seq",
]


def running_average_job(spark: SparkSession, root: str) -> DataFrame:
    """Mean trade value per symbol over every distinct write, collisions and late rows included."""
    return agg.running_average(c.unique_writes(spark, root, "symbol", "price", "volume")).select("symbol", "trades", "avg_price_x_volume")


RUNNING_AVERAGE_SQL = f"""
SELECT symbol, count(*) AS trades, avg(price * volume) AS avg_price_x_volume
FROM {c.SQL_DISTINCT_WRITES} GROUP BY symbol
"""


def average_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative mean per symbol at the end of each micro-batch in which it traded."""
    return agg.average_history(c.unique_writes(spark, root, "symbol", "batch_id", "price", "volume"), "batch_id")


AVERAGE_HISTORY_SQL = f"""
WITH b AS (
  SELECT symbol, batch_id, count(*) AS n, sum(price * volume) AS s
  FROM {c.SQL_DISTINCT_WRITES} GROUP BY symbol, batch_id)
SELECT symbol, batch_id,
       sum(n) OVER w AS trades,
       sum(s) OVER w / sum(n) OVER w AS avg_price_x_volume
FROM b WINDOW w AS (PARTITION BY symbol ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def windowed_average_job(spark: SparkSession, root: str) -> DataFrame:
    """Mean trade value per symbol in 10-second event-time windows."""
    return agg.windowed_average(c.unique_writes(spark, root, "symbol", "trade_ts", "price", "volume"), 10)


WINDOWED_AVERAGE_SQL = f"""
SELECT symbol, to_timestamp((epoch_us(trade_ts) // 10000000) * 10) AS window_start,
       to_timestamp((epoch_us(trade_ts) // 10000000) * 10 + 10) AS window_end,
       count(*) AS trades, avg(price * volume) AS avg_price_x_volume
FROM {c.SQL_DISTINCT_WRITES} GROUP BY 1, 2, 3
"""


def trade_notional_job(spark: SparkSession, root: str) -> DataFrame:
    """Price times volume for every distinct write."""
    return c.unique_writes(spark, root, "symbol", "price", "volume").select("uuid", "symbol", notional().alias("price_x_volume"))


TRADE_NOTIONAL_SQL = f"SELECT uuid, symbol, price * volume AS price_x_volume FROM {c.SQL_DISTINCT_WRITES}"


def conditions_text_job(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct write's condition list as compact JSON text."""
    return c.unique_writes(spark, root, "trade_conditions").select("uuid", conditions_text("trade_conditions").alias("conditions_text"))


CONDITIONS_TEXT_SQL = f"""
SELECT uuid, CASE WHEN trade_conditions IS NULL THEN NULL
  ELSE '[' || coalesce(array_to_string(list_transform(trade_conditions,
        lambda x: CASE WHEN x IS NULL THEN 'null' ELSE to_json(x)::VARCHAR END), ','), '') || ']' END
  AS conditions_text
FROM {c.SQL_DISTINCT_WRITES}
"""


def trade_table_as_of_batch_job(spark: SparkSession, root: str, batch: int = 25920) -> DataFrame:
    """The keyed trade table as it stood after ``batch`` (default: the batch ending 2025-06-03 12:00:05)."""
    w = c.writes(spark, root).filter(F.col("batch_id") <= F.lit(batch))
    return stored_trades(w).select(
        "uuid", "symbol", "trade_ts", "price", "volume", "batch_id", "write_seq"
    )


TRADE_TABLE_AS_OF_BATCH_SQL = """
SELECT uuid, symbol, trade_ts, price, volume, batch_id, write_seq FROM trade_writes
WHERE batch_id <= 25920
QUALIFY row_number() OVER (PARTITION BY symbol, trade_ts ORDER BY batch_id DESC, write_seq DESC) = 1
"""


def trade_table_compaction_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Rewrite the write log as the keyed trade table and switch readers to it in one step.

    The table is written partitioned by symbol and sorted by trade time
    inside each file, as a new version; the pointer switch makes it current.
    Returns the table read back from storage.
    """
    target = target or new_work_dir(spark, "trade_table")
    table = stored_trades(c.writes(spark, root)).select(*WRITE_COLUMNS)
    replace_table(table, target, partition_by=["symbol"], sort_within=["trade_ts"])
    return read_current(spark, target).select(*WRITE_COLUMNS)


TRADE_TABLE_COMPACTION_SQL = f"SELECT {', '.join(WRITE_COLUMNS)} FROM {c.SQL_STORED}"


def symbol_daily_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Daily trades, volume, value, price range and first/last trade per symbol."""
    return agg.symbol_daily_summary(c.stored(spark, root))


SYMBOL_DAILY_SUMMARY_SQL = f"""
SELECT symbol, DATE '1970-01-01' + CAST(epoch_us(trade_ts) // 86400000000 AS INTEGER) AS day,
       count(*) AS trades, sum(volume) AS total_volume, sum(price * volume) AS notional,
       min(price) AS min_price, max(price) AS max_price,
       min(trade_ts) AS first_trade_ts, max(trade_ts) AS last_trade_ts
FROM {c.SQL_STORED} GROUP BY 1, 2
"""


def ohlcv_bars_job(spark: SparkSession, root: str) -> DataFrame:
    """One-minute OHLCV bars per symbol."""
    return agg.ohlcv_bars(c.stored(spark, root), 60)


OHLCV_BARS_SQL = f"""
SELECT symbol, to_timestamp((epoch_us(trade_ts) // 60000000) * 60) AS minute,
       arg_min(price, trade_ts) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, trade_ts) AS close, sum(volume) AS volume, count(*) AS trades
FROM {c.SQL_STORED} GROUP BY 1, 2
"""


def vwap_bars_job(spark: SparkSession, root: str) -> DataFrame:
    """One-minute volume-weighted average price per symbol from the stored trade table."""
    return agg.vwap_bars(c.stored(spark, root), 60)


VWAP_BARS_SQL = f"""
SELECT symbol, to_timestamp((epoch_us(trade_ts) // 60000000) * 60) AS minute,
       CASE WHEN sum(volume) <> 0 THEN sum(price * volume) / sum(volume) END AS vwap,
       sum(volume) AS volume, sum(price * volume) AS notional, count(*) AS trades
FROM {c.SQL_STORED} GROUP BY 1, 2
"""


def last_price_grid_job(spark: SparkSession, root: str) -> DataFrame:
    """Hourly last-known price per symbol over the dashboard span, carried forward."""
    return last_price_grid(c.stored(spark, root), c.GRID_START, c.GRID_END, 3600)


LAST_PRICE_GRID_SQL = f"""
WITH s AS {c.SQL_STORED},
grid AS (SELECT unnest(generate_series(TIMESTAMPTZ '2025-06-02 01:00:00+00',
                                       TIMESTAMPTZ '2025-06-05 00:00:00+00', INTERVAL 1 HOUR)) AS grid_ts),
syms AS (SELECT DISTINCT symbol FROM s)
SELECT syms.symbol, grid.grid_ts,
       (SELECT max(trade_ts) FROM s WHERE s.symbol = syms.symbol AND s.trade_ts <= grid.grid_ts) AS last_trade_ts,
       (SELECT arg_max(price, trade_ts) FROM s WHERE s.symbol = syms.symbol AND s.trade_ts <= grid.grid_ts) AS last_price
FROM syms, grid
WHERE EXISTS (SELECT 1 FROM s WHERE s.symbol = syms.symbol AND s.trade_ts <= grid.grid_ts)
"""


def price_change_summary_job(spark: SparkSession, root: str, as_of: str = c.DEFAULT_AS_OF) -> DataFrame:
    """First and last price per symbol over the 24 hours before ``as_of``, and the change in percent."""
    return agg.price_change_summary(c.stored(spark, root), as_of, 24).select(
        "symbol", "trades", "first_price", "last_price", "change_pct"
    )


PRICE_CHANGE_SUMMARY_SQL = f"""
WITH r AS (SELECT symbol, count(*) AS trades, arg_min(price, trade_ts) AS first_price,
                  arg_max(price, trade_ts) AS last_price
           FROM {c.SQL_STORED}
           WHERE trade_ts >= {c.SQL_AS_OF} - INTERVAL 24 HOUR AND trade_ts <= {c.SQL_AS_OF}
           GROUP BY symbol)
SELECT symbol, trades, first_price, last_price,
       CASE WHEN first_price <> 0 THEN (last_price - first_price) / first_price * 100 END AS change_pct
FROM r
"""


def top_symbols_by_notional_job(spark: SparkSession, root: str, as_of: str = c.DEFAULT_AS_OF) -> DataFrame:
    """The ten symbols with the largest traded value in the 24 hours before ``as_of``."""
    return agg.top_symbols_by_notional(c.stored(spark, root), as_of, 24, 10)


TOP_SYMBOLS_BY_NOTIONAL_SQL = f"""
WITH r AS (SELECT symbol, sum(price * volume) AS notional, count(*) AS trades
           FROM {c.SQL_STORED}
           WHERE trade_ts >= {c.SQL_AS_OF} - INTERVAL 24 HOUR AND trade_ts <= {c.SQL_AS_OF}
           GROUP BY symbol)
SELECT CAST(row_number() OVER (ORDER BY notional DESC, symbol ASC) AS INTEGER) AS rank, symbol, notional, trades
FROM r ORDER BY notional DESC, symbol ASC LIMIT 10
"""


def activity_sessions_job(spark: SparkSession, root: str) -> DataFrame:
    """Per-symbol activity sessions separated by gaps of more than five minutes."""
    return activity_sessions(c.stored(spark, root), gap_seconds=300).select(
        "symbol", "session_start", "session_end", "trades", "total_volume"
    )


ACTIVITY_SESSIONS_SQL = f"""
WITH s AS (SELECT symbol, trade_ts, volume,
                  lag(trade_ts) OVER (PARTITION BY symbol ORDER BY trade_ts) AS prev FROM {c.SQL_STORED}),
f AS (SELECT *, CASE WHEN prev IS NULL OR trade_ts > prev + INTERVAL 5 MINUTE THEN 1 ELSE 0 END AS st FROM s),
g AS (SELECT *, sum(st) OVER (PARTITION BY symbol ORDER BY trade_ts ROWS UNBOUNDED PRECEDING) AS sid FROM f)
SELECT symbol, min(trade_ts) AS session_start, max(trade_ts) AS session_end,
       count(*) AS trades, sum(volume) AS total_volume
FROM g GROUP BY symbol, sid
"""


def ingestion_lag_quantiles_approx_job(spark: SparkSession, root: str) -> DataFrame:
    """Approximate p50/p95/p99 of ingestion lag per symbol."""
    return agg.ingestion_lag_quantiles(c.unique_writes(spark, root, "symbol", "trade_ts", "ingestion_ts"))


def trade_size_quantiles_approx_job(spark: SparkSession, root: str) -> DataFrame:
    """Approximate p50/p90/p99 of trade value per symbol."""
    return agg.trade_size_quantiles(c.unique_writes(spark, root, "symbol", "price", "volume"))


def distinct_keys_approx_job(spark: SparkSession, root: str) -> DataFrame:
    """Writes and approximate distinct store keys per hour of trade time."""
    return agg.distinct_keys_per_hour(c.writes(spark, root), rsd=0.01)


def condition_code_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """How many trades of each symbol carry each condition code."""
    return agg.condition_code_counts(c.unique_writes(spark, root, "symbol", "trade_conditions"))


CONDITION_CODE_COUNTS_SQL = f"""
WITH e AS (SELECT DISTINCT uuid, symbol, unnest(trade_conditions) AS code FROM {c.SQL_DISTINCT_WRITES})
SELECT symbol, code, count(*) AS trades FROM e WHERE code IS NOT NULL GROUP BY symbol, code
"""


def key_collision_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol: writes, keys, writes lost to the key and keys with conflicting values."""
    return quality.key_collision_report(c.unique_writes(spark, root, "symbol", "trade_ts", "price", "volume"))


KEY_COLLISION_REPORT_SQL = f"""
WITH k AS (SELECT symbol, trade_ts, count(*) AS n, count(DISTINCT (price, volume)) AS pairs
           FROM {c.SQL_DISTINCT_WRITES} GROUP BY symbol, trade_ts)
SELECT symbol, sum(n)::BIGINT AS writes, count(*) AS keys, (sum(n) - count(*))::BIGINT AS lost_writes,
       count(*) FILTER (WHERE pairs > 1) AS conflicting_keys
FROM k GROUP BY symbol
"""


def replayed_write_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Micro-batches written more than once, with their repeated rows."""
    return quality.replayed_write_report(c.writes(spark, root))


REPLAYED_WRITE_REPORT_SQL = """
SELECT batch_id, count(*) AS rows, count(DISTINCT uuid) AS distinct_rows,
       count(*) - count(DISTINCT uuid) AS repeated_rows
FROM trade_writes GROUP BY batch_id HAVING count(*) > count(DISTINCT uuid)
"""


def late_trade_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol: trades stored more than the 10-second watermark delay after they happened."""
    return quality.late_trade_report(c.unique_writes(spark, root, "symbol", "trade_ts", "ingestion_ts"), 10.0)


LATE_TRADE_REPORT_SQL = f"""
SELECT symbol, count(*) AS rows,
       count(*) FILTER (WHERE (epoch_us(ingestion_ts) - epoch_us(trade_ts)) / 1e6 > 10) AS late_rows,
       max((epoch_us(ingestion_ts) - epoch_us(trade_ts)) / 1e6) AS max_lag_seconds
FROM {c.SQL_DISTINCT_WRITES} GROUP BY symbol
"""


def ingestion_lag_stats_job(spark: SparkSession, root: str) -> DataFrame:
    """Hourly ingestion lag: rows, mean and max lag, and trades stamped ahead of processing."""
    return quality.ingestion_lag_stats(c.unique_writes(spark, root, "trade_ts", "ingestion_ts"))


INGESTION_LAG_STATS_SQL = f"""
SELECT to_timestamp((epoch_us(ingestion_ts) // 3600000000) * 3600) AS hour, count(*) AS rows,
       avg((epoch_us(ingestion_ts) - epoch_us(trade_ts)) / 1e6) AS avg_lag_seconds,
       max((epoch_us(ingestion_ts) - epoch_us(trade_ts)) / 1e6) AS max_lag_seconds,
       count(*) FILTER (WHERE trade_ts > ingestion_ts) AS future_rows
FROM {c.SQL_DISTINCT_WRITES} GROUP BY 1
"""


def batch_write_stats_job(spark: SparkSession, root: str) -> DataFrame:
    """Per micro-batch: time, distinct rows, symbols and trade-time spread."""
    return quality.batch_write_stats(c.unique_writes(spark, root, "batch_id", "ingestion_ts", "symbol", "trade_ts"))


BATCH_WRITE_STATS_SQL = f"""
SELECT batch_id, min(ingestion_ts) AS ingestion_ts, count(*) AS rows, count(DISTINCT symbol) AS symbols,
       min(trade_ts) AS min_trade_ts, max(trade_ts) AS max_trade_ts
FROM {c.SQL_DISTINCT_WRITES} GROUP BY batch_id
"""


def mean_emission_gaps_job(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol, stretches of more than 60 s without a mean emission, with the trades written meanwhile."""
    return quality.mean_emission_gaps(c.means(spark, root), c.writes(spark, root), 60)


MEAN_EMISSION_GAPS_SQL = """
WITH t AS (SELECT DISTINCT symbol, ingestion_ts FROM mean_writes),
g AS (SELECT symbol, lag(ingestion_ts) OVER (PARTITION BY symbol ORDER BY ingestion_ts) AS gap_start,
             ingestion_ts AS gap_end FROM t),
w AS (SELECT DISTINCT uuid, symbol, ingestion_ts FROM trade_writes)
SELECT g.symbol, g.gap_start, g.gap_end,
       (epoch_us(g.gap_end) - epoch_us(g.gap_start)) / 1e6 AS gap_seconds,
       (SELECT count(*) FROM w WHERE w.symbol = g.symbol AND w.ingestion_ts > g.gap_start
                                AND w.ingestion_ts < g.gap_end) AS trades_in_gap
FROM g WHERE g.gap_start IS NOT NULL AND (epoch_us(g.gap_end) - epoch_us(g.gap_start)) / 1e6 > 60
"""


# The maintained table holds the micro-batches up to this one before the run that is reported.
FOLDED_BEFORE = 25920


def trade_table_maintenance_job(spark: SparkSession, root: str) -> DataFrame:
    """Fold the later micro-batches into the maintained trade table; changes per symbol and trade date."""
    table = new_work_dir(spark, "maintained_trades")
    writes = c.writes(spark, root)
    before = fold_new_batches(spark, writes, table, FOLDED_BEFORE)
    last = fold_new_batches(spark, writes, table)
    stored = read_maintained_table(spark, table)
    if last is None:
        return table_changes(stored, read_fold(spark, table, -1 if before is None else before).limit(0))
    return table_changes(stored, read_fold(spark, table, last))


TRADE_TABLE_MAINTENANCE_SQL = f"""
WITH s AS (SELECT symbol, trade_ts::DATE AS trade_date, volume, batch_id, trade_ts FROM {c.SQL_STORED}),
old AS (SELECT DISTINCT symbol, trade_ts, true AS known FROM trade_writes WHERE batch_id <= {FOLDED_BEFORE})
SELECT s.symbol, s.trade_date, count(*) FILTER (WHERE known) AS rows_before,
       count(*) FILTER (WHERE known IS NULL) AS inserted,
       count(*) FILTER (WHERE known AND batch_id > {FOLDED_BEFORE}) AS replaced,
       count(*) AS rows_after, sum(volume) AS volume_after
FROM s LEFT JOIN old ON s.symbol IS NOT DISTINCT FROM old.symbol AND s.trade_ts IS NOT DISTINCT FROM old.trade_ts
GROUP BY s.symbol, s.trade_date
"""


def mean_history_repair_job(spark: SparkSession, root: str) -> DataFrame:
    """The mean history cleaned of emissions that a retry wrote twice; the stored history is replaced."""
    table = new_work_dir(spark, "mean_history")
    cleaned = without_repeated_emissions(c.means(spark, root))
    replace_table(cleaned.select("uuid", "symbol", "avg_price_x_volume", "ingestion_ts"), table)
    return read_current(spark, table)


MEAN_HISTORY_REPAIR_SQL = """
SELECT uuid, symbol, avg_price_x_volume, ingestion_ts FROM mean_writes m
WHERE NOT EXISTS (
    SELECT 1 FROM mean_writes o
    WHERE o.symbol = m.symbol AND o.avg_price_x_volume = m.avg_price_x_volume
      AND ((o.ingestion_ts < m.ingestion_ts AND o.ingestion_ts >= m.ingestion_ts - INTERVAL 30 SECOND)
           OR (o.ingestion_ts = m.ingestion_ts AND o.uuid < m.uuid)))
"""


def trade_symbol_repair_job(spark: SparkSession, root: str) -> DataFrame:
    """The trade table with padded and wrongly cased symbols moved to the listed one, the last write winning."""
    table = new_work_dir(spark, "repaired_trades")
    repaired = stored_trades(with_repaired_symbols(c.writes(spark, root), c.catalogue(spark, root)))
    columns = [
        "symbol", "trade_ts", "written_symbol", "uuid", "ingestion_ts", "price", "volume", "trade_conditions", "type",
    ]
    bucketed = repaired.select(*columns, symbol_bucket("symbol").alias("symbol_bucket"))
    replace_table(bucketed, table, partition_by=["symbol_bucket"], sort_within=["symbol", "trade_ts"])
    return read_current(spark, table).select(*columns)


TRADE_SYMBOL_REPAIR_SQL = """
WITH l AS (SELECT DISTINCT symbol, lower(trim(symbol, ' ')) AS k FROM symbol_catalogue),
u AS (SELECT k, min(symbol) AS listed FROM l GROUP BY k HAVING count(*) = 1),
w AS (SELECT t.* EXCLUDE (symbol), t.symbol AS written_symbol,
             CASE WHEN t.symbol IN (SELECT symbol FROM l) THEN t.symbol ELSE coalesce(u.listed, t.symbol) END AS symbol
      FROM trade_writes t LEFT JOIN u ON lower(trim(t.symbol, ' ')) = u.k)
SELECT symbol, trade_ts, written_symbol, uuid, ingestion_ts, price, volume, trade_conditions, type FROM w
QUALIFY row_number() OVER (PARTITION BY symbol, trade_ts ORDER BY batch_id DESC, write_seq DESC) = 1
"""
