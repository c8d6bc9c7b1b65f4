"""Jobs over tickers, the catalogue and aliases, and trades filtered by subscription."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradestream.functions.time import cutoff
from tradestream.operators import symbols as sym
from tradestream.operators.serving import alias_price_series
from tradestream.operators.store import stored_trades
from tradestream.plans import common as c
from tradestream.session import new_work_dir
from tradestream.sources.tables import read_current, replace_table

# Symbols the subscription check accepts (exact match, validation on).
SQL_SUBSCRIBED = (
    "(SELECT DISTINCT ticker AS symbol FROM ticker_requests "
    "WHERE ticker IN (SELECT symbol FROM symbol_catalogue))"
)


def ticker_subscription_job(spark: SparkSession, root: str, validate: bool = True) -> DataFrame:
    """Which requested tickers to subscribe, with request counts."""
    return sym.ticker_subscription(c.requests(spark, root), c.catalogue(spark, root), validate)


TICKER_SUBSCRIPTION_SQL = """
SELECT ticker, bool_or(ticker IN (SELECT symbol FROM symbol_catalogue)) AS subscribe, count(*) AS requests
FROM ticker_requests GROUP BY ticker
"""


def valid_tickers_job(spark: SparkSession, root: str) -> DataFrame:
    """Requested tickers listed in the catalogue, with display name and description."""
    return sym.valid_tickers(c.requests(spark, root), c.catalogue(spark, root))


VALID_TICKERS_SQL = """
SELECT DISTINCT r.ticker, k.display_symbol, k.description
FROM (SELECT DISTINCT ticker FROM ticker_requests) r
JOIN (SELECT DISTINCT ON (symbol) * FROM symbol_catalogue) k ON r.ticker = k.symbol
"""


def invalid_tickers_job(spark: SparkSession, root: str) -> DataFrame:
    """Requested tickers the catalogue does not list, with request counts."""
    return sym.invalid_tickers(c.requests(spark, root), c.catalogue(spark, root))


INVALID_TICKERS_SQL = """
SELECT ticker, count(*) AS requests FROM ticker_requests
WHERE ticker NOT IN (SELECT symbol FROM symbol_catalogue) GROUP BY ticker
"""


def subscribed_trades_job(spark: SparkSession, root: str) -> DataFrame:
    """Distinct written trades of subscribed symbols."""
    trades = c.unique_writes(spark, root, "symbol", "trade_ts", "price", "volume")
    kept = sym.subscribed_trades(trades, c.requests(spark, root), c.catalogue(spark, root))
    return kept.select("uuid", "symbol", "trade_ts", "price", "volume")


SUBSCRIBED_TRADES_SQL = f"""
SELECT uuid, symbol, trade_ts, price, volume FROM {c.SQL_DISTINCT_WRITES}
WHERE symbol IN (SELECT symbol FROM {SQL_SUBSCRIBED})
"""


def resolve_aliases_job(spark: SparkSession, root: str) -> DataFrame:
    """Each alias's target symbol and whether the catalogue lists it."""
    return sym.resolve_aliases(c.aliases(spark, root), c.catalogue(spark, root))


RESOLVE_ALIASES_SQL = """
SELECT alias, symbol, symbol IN (SELECT symbol FROM symbol_catalogue) AS listed FROM symbol_aliases
"""


def symbol_catalogue_refresh_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Rebuild the symbol dimension, replacing the previous one, and return it as stored."""
    target = target or new_work_dir(spark, "symbol_dimension")
    dim = sym.symbol_dimension(c.catalogue(spark, root), c.writes(spark, root))
    replace_table(dim, target)
    return read_current(spark, target)


SYMBOL_CATALOGUE_REFRESH_SQL = """
SELECT symbol, display_symbol, description, sym_type,
       symbol IN (SELECT symbol FROM trade_writes) AS traded
FROM (SELECT DISTINCT ON (symbol) * FROM symbol_catalogue)
"""


def uncatalogued_symbols_job(spark: SparkSession, root: str) -> DataFrame:
    """Stored symbols missing from the catalogue, with their activity span."""
    return sym.uncatalogued_symbols(c.stored(spark, root), c.catalogue(spark, root))


UNCATALOGUED_SYMBOLS_SQL = f"""
SELECT symbol, count(*) AS rows, min(trade_ts) AS first_trade_ts, max(trade_ts) AS last_trade_ts
FROM {c.SQL_STORED} WHERE symbol NOT IN (SELECT symbol FROM symbol_catalogue) GROUP BY symbol
"""


def unsubscribed_trade_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Written trades of symbols nobody subscribed to, and whether the catalogue lists them."""
    return sym.unsubscribed_trade_report(c.writes(spark, root), c.requests(spark, root), c.catalogue(spark, root))


UNSUBSCRIBED_TRADE_REPORT_SQL = f"""
SELECT symbol, count(DISTINCT uuid) AS rows, symbol IN (SELECT symbol FROM symbol_catalogue) AS in_catalogue
FROM trade_writes WHERE symbol NOT IN (SELECT symbol FROM {SQL_SUBSCRIBED}) GROUP BY symbol
"""


def stale_subscriptions_job(spark: SparkSession, root: str, as_of: str = c.DEFAULT_AS_OF) -> DataFrame:
    """Subscribed symbols with no trade in the minute before ``as_of``."""
    return sym.stale_subscriptions(
        c.writes(spark, root), c.requests(spark, root), c.catalogue(spark, root), cutoff(as_of, 1)
    )


STALE_SUBSCRIPTIONS_SQL = f"""
SELECT s.symbol, max(w.trade_ts) AS last_trade_ts,
       coalesce(max(w.trade_ts) < {c.SQL_AS_OF} - INTERVAL 1 MINUTE, true) AS stale
FROM {SQL_SUBSCRIBED} s LEFT JOIN trade_writes w ON w.symbol = s.symbol GROUP BY s.symbol
"""


def alias_price_series_job(spark: SparkSession, root: str) -> DataFrame:
    """Stored prices by ingestion time for every alias."""
    aliases = c.aliases(spark, root)
    targets = aliases.select("symbol").distinct()
    stored = stored_trades(c.writes(spark, root).join(targets, "symbol", "left_semi"))
    return alias_price_series(stored, aliases)


ALIAS_PRICE_SERIES_SQL = f"""
SELECT a.alias, s.trade_ts, s.price, s.ingestion_ts FROM symbol_aliases a JOIN {c.SQL_STORED} s ON s.symbol = a.symbol
"""
