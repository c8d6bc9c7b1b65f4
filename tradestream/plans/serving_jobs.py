"""Dashboard panel and live-chart jobs with their default symbol, alias and time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradestream.operators import serving
from tradestream.operators.store import stored_trades
from tradestream.operators.symbols import subscribed_symbols
from tradestream.plans import common as c
from tradestream.plans.symbol_jobs import SQL_SUBSCRIBED


def _stored_for(spark: SparkSession, root: str, symbol: str) -> DataFrame:
    return stored_trades(serving.for_symbol(c.writes(spark, root), symbol))


def price_series_job(spark: SparkSession, root: str, symbol: str = c.DEFAULT_SYMBOL) -> DataFrame:
    """Price panel: price and ingestion time of every stored trade of the symbol."""
    return serving.price_series(_stored_for(spark, root, symbol), symbol)


PRICE_SERIES_SQL = f"SELECT price, ingestion_ts FROM {c.SQL_STORED} WHERE symbol = 'VALDEX:QRVUSD'"


def volume_series_job(spark: SparkSession, root: str, symbol: str = c.DEFAULT_SYMBOL) -> DataFrame:
    """Volume panel: volume and ingestion time of every stored trade of the symbol."""
    return serving.volume_series(_stored_for(spark, root, symbol), symbol)


VOLUME_SERIES_SQL = f"SELECT volume, ingestion_ts FROM {c.SQL_STORED} WHERE symbol = 'VALDEX:QRVUSD'"


def average_series_job(spark: SparkSession, root: str, symbol: str = c.DEFAULT_SYMBOL) -> DataFrame:
    """Mean panel: emitted means of the symbol in time order."""
    return serving.average_series(c.means(spark, root), symbol)


AVERAGE_SERIES_SQL = """
SELECT avg_price_x_volume, ingestion_ts FROM mean_writes WHERE symbol = 'VALDEX:QRVUSD' ORDER BY ingestion_ts
"""


def recent_trades_job(
    spark: SparkSession, root: str, symbol: str = c.DEFAULT_SYMBOL, as_of: str = c.DEFAULT_AS_OF
) -> DataFrame:
    """Live view: the symbol's stored trades since one minute before ``as_of``."""
    return serving.recent_trades(c.writes(spark, root), symbol, as_of, 1)


RECENT_TRADES_SQL = f"""
SELECT symbol, trade_ts, ingestion_ts, price, trade_conditions, type, uuid, volume FROM {c.SQL_STORED}
WHERE symbol = 'VALDEX:QRVUSD' AND trade_ts >= {c.SQL_AS_OF} - INTERVAL 1 MINUTE ORDER BY trade_ts
"""


def recent_averages_job(
    spark: SparkSession, root: str, symbol: str = c.DEFAULT_SYMBOL, as_of: str = c.DEFAULT_AS_OF
) -> DataFrame:
    """Live view: the symbol's emitted means since one minute before ``as_of``."""
    return serving.recent_averages(c.means(spark, root), symbol, as_of, 1)


RECENT_AVERAGES_SQL = f"""
SELECT uuid, ingestion_ts, avg_price_x_volume, symbol FROM mean_writes
WHERE symbol = 'VALDEX:QRVUSD' AND ingestion_ts >= {c.SQL_AS_OF} - INTERVAL 1 MINUTE ORDER BY ingestion_ts
"""


def dashboard_range_job(spark: SparkSession, root: str, as_of: str = c.DEFAULT_AS_OF) -> DataFrame:
    """Stored trades of all symbols ingested in the 30 minutes before ``as_of``."""
    stored = serving.stored_ingested_in_range(c.writes(spark, root), as_of, 30)
    return stored.select("symbol", "trade_ts", "ingestion_ts", "price", "volume")


DASHBOARD_RANGE_SQL = f"""
SELECT symbol, trade_ts, ingestion_ts, price, volume FROM {c.SQL_STORED}
WHERE ingestion_ts BETWEEN {c.SQL_AS_OF} - INTERVAL 30 MINUTE AND {c.SQL_AS_OF}
"""


def downsample_job(
    spark: SparkSession, root: str, symbol: str = c.DEFAULT_SYMBOL, end: str = c.DEFAULT_AS_OF
) -> DataFrame:
    """The symbol's price and volume over the 30 minutes before ``end``, fitted into 2000 points."""
    recent = serving.stored_ingested_in_range(serving.for_symbol(c.writes(spark, root), symbol), end, 30)
    return serving.downsample(recent, symbol, end, 30, 2000, 1.0)


DOWNSAMPLE_SQL = f"""
WITH r AS (SELECT (epoch_us(ingestion_ts) - epoch_us({c.SQL_AS_OF} - INTERVAL 30 MINUTE)) // 1000000 AS b,
                  price, volume
           FROM {c.SQL_STORED} WHERE symbol = 'VALDEX:QRVUSD'
             AND ingestion_ts BETWEEN {c.SQL_AS_OF} - INTERVAL 30 MINUTE AND {c.SQL_AS_OF}),
g AS (SELECT b, count(*) AS points, avg(price) AS p, avg(volume) AS v FROM r GROUP BY b)
SELECT 'price' AS series, {c.SQL_AS_OF} - INTERVAL 30 MINUTE + to_seconds(b) AS bucket_start, points, p AS value FROM g
UNION ALL
SELECT 'volume', {c.SQL_AS_OF} - INTERVAL 30 MINUTE + to_seconds(b), points, v FROM g
"""


def chart_series_job(spark: SparkSession, root: str) -> DataFrame:
    """Labelled price, volume and mean series for every symbol."""
    return serving.chart_series(c.stored(spark, root), c.means(spark, root))


CHART_SERIES_SQL = f"""
SELECT symbol, 'price' AS series, symbol || ' Live' AS label, trade_ts AS ts, price AS value FROM {c.SQL_STORED}
UNION ALL
SELECT symbol, 'volume', symbol || ' Volume', trade_ts, volume FROM {c.SQL_STORED}
UNION ALL
SELECT symbol, 'mean', symbol || ' Aggregated', ingestion_ts, avg_price_x_volume FROM mean_writes
"""


def dashboard_panel_refresh_job(spark: SparkSession, root: str, as_of: str = c.DEFAULT_AS_OF) -> DataFrame:
    """All panels' series for every subscribed symbol over the 30 minutes before ``as_of``."""
    symbols = subscribed_symbols(c.requests(spark, root), c.catalogue(spark, root))
    return serving.dashboard_panel_refresh(c.writes(spark, root), c.means(spark, root), symbols, as_of, 30)


DASHBOARD_PANEL_REFRESH_SQL = f"""
WITH s AS (SELECT * FROM {c.SQL_STORED} WHERE symbol IN (SELECT symbol FROM {SQL_SUBSCRIBED})
           AND ingestion_ts BETWEEN {c.SQL_AS_OF} - INTERVAL 30 MINUTE AND {c.SQL_AS_OF})
SELECT symbol, 'price' AS series, ingestion_ts AS ts, price AS value FROM s
UNION ALL SELECT symbol, 'volume', ingestion_ts, volume FROM s
UNION ALL SELECT symbol, 'mean', ingestion_ts, avg_price_x_volume FROM mean_writes
  WHERE symbol IN (SELECT symbol FROM {SQL_SUBSCRIBED})
    AND ingestion_ts BETWEEN {c.SQL_AS_OF} - INTERVAL 30 MINUTE AND {c.SQL_AS_OF}
"""


def live_chart_refresh_job(
    spark: SparkSession, root: str, alias: str = c.DEFAULT_ALIAS, as_of: str = c.DEFAULT_AS_OF
) -> DataFrame:
    """Live chart of a short name: its labelled trades and means of the last minute."""
    return serving.live_chart_refresh(c.writes(spark, root), c.means(spark, root), c.aliases(spark, root), alias, as_of, 1)


LIVE_CHART_REFRESH_SQL = f"""
WITH a AS (SELECT alias, symbol FROM symbol_aliases WHERE alias = 'QRV'),
s AS (SELECT t.*, a.alias FROM {c.SQL_STORED} t JOIN a ON t.symbol = a.symbol
      WHERE t.trade_ts >= {c.SQL_AS_OF} - INTERVAL 1 MINUTE)
SELECT symbol, 'price' AS series, alias || ' Live' AS label, trade_ts AS ts, price AS value FROM s
UNION ALL SELECT symbol, 'volume', alias || ' Volume', trade_ts, volume FROM s
UNION ALL SELECT m.symbol, 'mean', a.alias || ' Aggregated', m.ingestion_ts, m.avg_price_x_volume
  FROM mean_writes m JOIN a ON m.symbol = a.symbol WHERE m.ingestion_ts >= {c.SQL_AS_OF} - INTERVAL 1 MINUTE
"""


def latest_mean_per_symbol_job(spark: SparkSession, root: str) -> DataFrame:
    """The most recently emitted mean per symbol."""
    return serving.latest_mean_per_symbol(c.means(spark, root))


LATEST_MEAN_PER_SYMBOL_SQL = """
SELECT symbol, ingestion_ts, avg_price_x_volume, uuid FROM mean_writes
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY ingestion_ts DESC, uuid DESC) = 1
"""


def trade_by_id_job(spark: SparkSession, root: str) -> DataFrame:
    """Point lookup of the stored trade whose id is that of the first write in the log."""
    writes = c.writes(spark, root)
    first_id = writes.agg(F.min_by("uuid", "write_seq")).first()[0]
    return serving.trade_by_id(writes, first_id or "")


TRADE_BY_ID_SQL = f"""
SELECT uuid, symbol, trade_ts, ingestion_ts, price, volume, trade_conditions, type FROM {c.SQL_STORED}
WHERE uuid = (SELECT arg_min(uuid, write_seq) FROM trade_writes)
"""
