"""Dashboard and live-chart queries over the stored trade table and the mean history.

Symbol and time predicates are plain comparisons on bare columns, so they
reach the Parquet scan as pushed filters.  Predicates on key columns
(``symbol``, ``trade_ts``) are applied before last-write-wins compaction,
which is exact because a key's writes all share them.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradestream.functions.time import cutoff, lookback_start, to_utc_timestamp_literal
from tradestream.operators.store import stored_trades
from tradestream.schemas import TRADE_COLUMNS

# A point in time: text or datetime (UTC when naive), a Column, or None for now.
Clock = str | _dt.datetime | Column | None

# How often the dashboard panels and the live chart re-run their queries (seconds);
# pass as_of=None so that each run covers the range ending now.
PANEL_REFRESH_SECONDS = 5
LIVE_TRADES_REFRESH_SECONDS = 1
LIVE_MEANS_REFRESH_SECONDS = 10

# Chart label suffixes for the three series a live chart draws.
SERIES_LABELS = {"price": " Live", "volume": " Volume", "mean": " Aggregated"}


def for_symbol(df: DataFrame, symbol: str) -> DataFrame:
    """Exact, case-sensitive symbol equality."""
    return df.filter(F.col("symbol") == F.lit(symbol))


def since(df: DataFrame, ts_col: str, as_of: Clock, minutes: int) -> DataFrame:
    """Rows at or after the live-view cutoff (``as_of`` minus ``minutes``, whole seconds); no upper bound."""
    return df.filter(F.col(ts_col) >= cutoff(as_of, minutes))


def in_range(df: DataFrame, ts_col: str, as_of: Clock, minutes: int) -> DataFrame:
    """Rows with ``as_of - minutes <= ts <= as_of``, both ends inclusive."""
    end = to_utc_timestamp_literal(as_of)
    return df.filter((F.col(ts_col) >= lookback_start(as_of, minutes * 60)) & (F.col(ts_col) <= end))


def price_series(stored: DataFrame, symbol: str, time_col: str = "ingestion_ts") -> DataFrame:
    """Price and time of every stored trade of one symbol."""
    return for_symbol(stored, symbol).select("price", time_col)


def volume_series(stored: DataFrame, symbol: str, time_col: str = "ingestion_ts") -> DataFrame:
    """Volume and time of every stored trade of one symbol."""
    return for_symbol(stored, symbol).select("volume", time_col)


def average_series(means: DataFrame, symbol: str) -> DataFrame:
    """Emitted means of one symbol and their times, in time order."""
    return for_symbol(means, symbol).select("avg_price_x_volume", "ingestion_ts").orderBy("ingestion_ts")


def recent_trades(writes: DataFrame, symbol: str, as_of: Clock, minutes: int = 1) -> DataFrame:
    """All columns of one symbol's stored trades since the cutoff, ascending by trade time."""
    candidates = since(for_symbol(writes, symbol), "trade_ts", as_of, minutes)
    return stored_trades(candidates).select(*TRADE_COLUMNS).orderBy("trade_ts")


def recent_averages(means: DataFrame, symbol: str, as_of: Clock, minutes: int = 1) -> DataFrame:
    """One symbol's emitted means since the cutoff, filtered and ordered on emission time."""
    return (
        since(for_symbol(means, symbol), "ingestion_ts", as_of, minutes)
        .select("uuid", "ingestion_ts", "avg_price_x_volume", "symbol")
        .orderBy("ingestion_ts")
    )


def stored_ingested_in_range(writes: DataFrame, as_of: Clock, minutes: int) -> DataFrame:
    """Stored rows (last write per key) whose ingestion time lies in the range, from the write log.

    Only keys with at least one write ingested in the range can have a
    winning write there, so the log is first cut to those keys (a small
    semi-join side that Spark can broadcast or turn into a runtime filter)
    and only their writes are compacted.  Exact, without shuffling the
    whole log.
    """
    keys = in_range(writes, "ingestion_ts", as_of, minutes).select("symbol", "trade_ts").distinct()
    candidates = writes.join(keys, ["symbol", "trade_ts"], "left_semi")
    return in_range(stored_trades(candidates), "ingestion_ts", as_of, minutes)


def dashboard_range(stored: DataFrame, as_of: Clock, minutes: int = 30) -> DataFrame:
    """Stored trades of all symbols whose ingestion time lies in ``[as_of - minutes, as_of]``."""
    return in_range(stored, "ingestion_ts", as_of, minutes).select(
        "symbol", "trade_ts", "ingestion_ts", "price", "volume"
    )


def downsample(
    stored: DataFrame,
    symbol: str,
    end: Clock,
    minutes: int = 30,
    max_points: int = 2000,
    min_interval_seconds: float = 1.0,
) -> DataFrame:
    """Fit one symbol's price and volume series into a point budget.

    The interval is the larger of ``min_interval_seconds`` and the range
    divided by ``max_points``; each non-empty bucket gives one point per
    series, the mean over the bucket.
    """
    span_micros = minutes * 60 * 1_000_000
    interval_micros = max(int(min_interval_seconds * 1_000_000), span_micros // max_points)
    end_ts = to_utc_timestamp_literal(end)
    start_ts = lookback_start(end, minutes * 60)
    bucket = F.floor((F.unix_micros("ingestion_ts") - F.unix_micros(start_ts)) / F.lit(interval_micros))
    rows = for_symbol(stored, symbol).filter(
        (F.col("ingestion_ts") >= start_ts) & (F.col("ingestion_ts") <= end_ts)
    )
    per_bucket = rows.withColumn("_bucket", bucket.cast("long")).groupBy("_bucket").agg(
        F.count(F.lit(1)).alias("points"),
        F.avg("price").alias("_price"),
        F.avg("volume").alias("_volume"),
    )
    bucket_start = F.timestamp_micros(F.unix_micros(start_ts) + F.col("_bucket") * F.lit(interval_micros))
    return per_bucket.select(
        bucket_start.alias("bucket_start"),
        "points",
        F.explode(
            F.array(
                F.struct(F.lit("price").alias("series"), F.col("_price").alias("value")),
                F.struct(F.lit("volume").alias("series"), F.col("_volume").alias("value")),
            )
        ).alias("_s"),
    ).select(F.col("_s.series").alias("series"), "bucket_start", "points", F.col("_s.value").alias("value"))


def trade_series(stored: DataFrame, ts_col: str) -> DataFrame:
    """Two rows per stored trade: series ``price`` and ``volume`` at ``ts_col``."""
    return stored.select(
        "symbol",
        F.col(ts_col).alias("ts"),
        F.explode(
            F.array(
                F.struct(F.lit("price").alias("series"), F.col("price").alias("value")),
                F.struct(F.lit("volume").alias("series"), F.col("volume").alias("value")),
            )
        ).alias("_s"),
    ).select("symbol", F.col("_s.series").alias("series"), "ts", F.col("_s.value").alias("value"))


def mean_series(means: DataFrame) -> DataFrame:
    """One row per emitted mean: series ``mean`` at its emission time."""
    return means.select(
        "symbol",
        F.lit("mean").alias("series"),
        F.col("ingestion_ts").alias("ts"),
        F.col("avg_price_x_volume").alias("value"),
    )


def with_labels(series: DataFrame, name_col: str = "symbol") -> DataFrame:
    """Add the chart label: the name followed by the series' suffix."""
    suffix = F.when(F.col("series") == "price", F.lit(SERIES_LABELS["price"])).when(
        F.col("series") == "volume", F.lit(SERIES_LABELS["volume"])
    ).otherwise(F.lit(SERIES_LABELS["mean"]))
    return series.withColumn("label", F.concat(F.col(name_col), suffix))


def chart_series(stored: DataFrame, means: DataFrame) -> DataFrame:
    """Labelled price, volume (at trade time) and mean (at emission time) series for every symbol."""
    both = trade_series(stored, "trade_ts").unionByName(mean_series(means))
    return with_labels(both).select("symbol", "series", "label", "ts", "value")


def dashboard_panel_refresh(
    writes: DataFrame, means: DataFrame, symbols: DataFrame, as_of: Clock, minutes: int = 30
) -> DataFrame:
    """Price, volume and mean series by ingestion time for the given symbols over the range.

    ``symbols`` is a one-column table of subscribed symbols; it restricts the
    write log before compaction, which is exact because symbol is in the key,
    and only keys with a write ingested in the range are compacted.
    """
    trades = stored_ingested_in_range(writes.join(symbols, "symbol", "left_semi"), as_of, minutes)
    recent_means = in_range(means, "ingestion_ts", as_of, minutes).join(symbols, "symbol", "left_semi")
    return trade_series(trades, "ingestion_ts").unionByName(mean_series(recent_means)).select(
        "symbol", "series", "ts", "value"
    )


def live_chart_refresh(
    writes: DataFrame, means: DataFrame, aliases: DataFrame, alias: str, as_of: Clock, minutes: int = 1
) -> DataFrame:
    """Resolve a short name, then its labelled trades and means since the cutoff."""
    target = aliases.filter(F.col("alias") == F.lit(alias)).select("symbol", "alias")
    recent_writes = since(writes, "trade_ts", as_of, minutes).join(target.select("symbol"), "symbol", "left_semi")
    trades = trade_series(stored_trades(recent_writes), "trade_ts").join(target, "symbol")
    recent_means = mean_series(since(means, "ingestion_ts", as_of, minutes)).join(target, "symbol")
    both = trades.unionByName(recent_means)
    return with_labels(both, "alias").select("symbol", "series", "label", "ts", "value")


def alias_price_series(stored_for_aliases: DataFrame, aliases: DataFrame) -> DataFrame:
    """Stored prices by ingestion time for every alias of each symbol."""
    return stored_for_aliases.join(aliases, "symbol").select("alias", "trade_ts", "price", "ingestion_ts")


def latest_mean_per_symbol(means: DataFrame) -> DataFrame:
    """Most recent emitted mean per symbol; ties on time go to the greatest uuid."""
    latest = means.groupBy("symbol").agg(
        F.max(F.struct("ingestion_ts", "uuid", "avg_price_x_volume")).alias("_m")
    )
    return latest.select("symbol", "_m.ingestion_ts", "_m.avg_price_x_volume", "_m.uuid")


def trade_by_id(writes: DataFrame, trade_uuid: str | DataFrame) -> DataFrame:
    """The stored row with the given id, if that write still holds its key.

    ``trade_uuid`` is an id or a one-column table of ids.  The write is found
    by id, then only its key is compacted: two selective reads instead of
    compacting the whole table.  A single id is compared in the scan itself,
    where row-group statistics and Bloom filters on ``uuid`` can skip data.
    """
    if isinstance(trade_uuid, str):
        ids = writes.sparkSession.createDataFrame([(trade_uuid,)], "uuid string")
        found = writes.filter(F.col("uuid") == F.lit(trade_uuid))
    else:
        ids = trade_uuid.select("uuid")
        found = writes.join(ids, "uuid", "left_semi")
    hit = found.select("symbol", "trade_ts").distinct()
    same_key = writes.join(hit, ["symbol", "trade_ts"], "left_semi")
    return (
        stored_trades(same_key)
        .join(ids, "uuid", "left_semi")
        .select("uuid", "symbol", "trade_ts", "ingestion_ts", "price", "volume", "trade_conditions", "type")
    )
