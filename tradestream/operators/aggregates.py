"""Per-symbol aggregates of trade value, volume and time.

Every aggregate here is algebraic (count, sum, min, max, min_by, max_by) or a
mergeable sketch (percentile, HyperLogLog), so Spark combines partial results
on the map side before the shuffle.  A symbol holding a large share of all
trades therefore costs one partial row per input partition, not a hot task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradestream.functions.columns import notional
from tradestream.functions.time import lookback_start, seconds_between, to_utc_timestamp_literal, utc_date, utc_floor


# Decimal form of prices and volumes for exact sums: feed values carry at
# most eight decimals (and stay below 1e10), so this recovers them exactly
# from their doubles, and a product fits decimal(37,16) without rounding.
EXACT_DECIMAL = "decimal(18,8)"


def running_average(trades: DataFrame, exact: bool = False) -> DataFrame:
    """Mean of price * volume per symbol over every trade, with the trade count.

    No time window applies: late trades and trades that later lose their
    store key all count.  With ``exact``, products and their sum are
    decimals, so the mean does not depend on how rows are partitioned or
    batched; the default sums doubles.
    """
    if exact:
        product = F.col("price").cast(EXACT_DECIMAL) * F.col("volume").cast(EXACT_DECIMAL)
        mean = (F.sum(product) / F.count(F.lit(1))).cast("double")
    else:
        mean = F.avg(notional())
    return trades.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("trades"),
        mean.alias("avg_price_x_volume"),
    )


def average_history(trades: DataFrame, batch_col: str = "batch_id") -> DataFrame:
    """Cumulative mean per symbol at the end of each batch in which it traded.

    Trades are first summed per (symbol, batch); the running sums then run
    over that small table, whose size is bounded by the number of batches,
    not by the number of trades.
    """
    per_batch = trades.groupBy("symbol", batch_col).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(notional()).alias("_s")
    )
    w = Window.partitionBy("symbol").orderBy(batch_col).rowsBetween(Window.unboundedPreceding, 0)
    return per_batch.select(
        "symbol",
        batch_col,
        F.sum("_n").over(w).alias("trades"),
        (F.sum("_s").over(w) / F.sum("_n").over(w)).alias("avg_price_x_volume"),
    )


def windowed_average(trades: DataFrame, width_seconds: int = 10) -> DataFrame:
    """Mean of price * volume per symbol in fixed event-time windows aligned to the epoch."""
    start = utc_floor("trade_ts", width_seconds)
    return (
        trades.withColumn("window_start", start)
        .groupBy("symbol", "window_start")
        .agg(F.count(F.lit(1)).alias("trades"), F.avg(notional()).alias("avg_price_x_volume"))
        .select(
            "symbol",
            "window_start",
            (F.col("window_start") + F.make_dt_interval(secs=F.lit(width_seconds))).alias("window_end"),
            "trades",
            "avg_price_x_volume",
        )
    )


def window_corrections(live: DataFrame, complete: DataFrame) -> DataFrame:
    """Windows whose live value missed late trades, with the complete value and the live one beside it.

    ``live`` and ``complete`` hold one row per symbol and window, as
    :func:`windowed_average` returns them.  A window that the live stream
    never emitted, because all its trades came too late, has 0 live trades
    and no live mean.
    """
    seen = live.select(
        F.col("symbol").alias("_symbol"),
        F.col("window_start").alias("_start"),
        F.col("trades").alias("_trades"),
        F.col("avg_price_x_volume").alias("live_avg_price_x_volume"),
    )
    same = F.col("symbol").eqNullSafe(F.col("_symbol")) & (F.col("window_start") == F.col("_start"))
    live_trades = F.coalesce("_trades", F.lit(0)).cast("long")
    return (
        complete.join(seen, same, "left")
        .withColumn("live_trades", live_trades)
        .filter("trades > live_trades")
        .select(*complete.columns, "live_trades", "live_avg_price_x_volume")
    )


def corrected_windows(live: DataFrame, corrections: DataFrame) -> DataFrame:
    """The live windows with the corrected ones put in place of their own, or added."""
    fixed = corrections.select(F.col("symbol").alias("_symbol"), F.col("window_start").alias("_start"))
    same = F.col("symbol").eqNullSafe(F.col("_symbol")) & (F.col("window_start") == F.col("_start"))
    return live.join(fixed, same, "left_anti").unionByName(corrections.select(*live.columns))


def symbol_quantiles(
    df: DataFrame, value: Column, quantiles: dict[str, float], accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles of ``value`` per symbol, plus the exact row count.

    ``percentile_approx`` returns values that occur in the data, with rank
    error at most ``1 / accuracy`` of the rows.
    """
    names = list(quantiles)
    q = F.percentile_approx(value, [quantiles[n] for n in names], accuracy).alias("_q")
    agg = df.groupBy("symbol").agg(F.count(F.lit(1)).alias("rows"), q)
    return agg.select("symbol", "rows", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def ingestion_lag_quantiles(trades: DataFrame) -> DataFrame:
    """Approximate p50, p95 and p99 of ingestion lag in seconds per symbol."""
    return symbol_quantiles(
        trades, seconds_between("ingestion_ts", "trade_ts"), {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    )


def trade_size_quantiles(trades: DataFrame) -> DataFrame:
    """Approximate p50, p90 and p99 of trade value per symbol."""
    return symbol_quantiles(trades, notional(), {"p50": 0.5, "p90": 0.9, "p99": 0.99})


def distinct_keys_per_hour(writes: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Writes and an estimate of distinct store keys per hour of trade time (HyperLogLog)."""
    return (
        writes.withColumn("hour", utc_floor("trade_ts", 3600))
        .groupBy("hour")
        .agg(
            F.count(F.lit(1)).alias("writes"),
            F.approx_count_distinct(F.struct("symbol", "trade_ts"), rsd).cast("long").alias("approx_keys"),
        )
    )


def symbol_daily_summary(stored: DataFrame) -> DataFrame:
    """Trades, volume, traded value, price range and first and last trade per symbol and UTC day."""
    return (
        stored.withColumn("day", utc_date("trade_ts"))
        .groupBy("symbol", "day")
        .agg(
            F.count(F.lit(1)).alias("trades"),
            F.sum("volume").alias("total_volume"),
            F.sum(notional()).alias("notional"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            F.min("trade_ts").alias("first_trade_ts"),
            F.max("trade_ts").alias("last_trade_ts"),
        )
    )


def ohlcv_bars(stored: DataFrame, bar_seconds: int = 60) -> DataFrame:
    """Open, high, low, close, volume and trade count per symbol and bar."""
    return (
        stored.withColumn("minute", utc_floor("trade_ts", bar_seconds))
        .groupBy("symbol", "minute")
        .agg(
            F.min_by("price", "trade_ts").alias("open"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.max_by("price", "trade_ts").alias("close"),
            F.sum("volume").alias("volume"),
            F.count(F.lit(1)).alias("trades"),
        )
    )


def vwap_bars(stored: DataFrame, bar_seconds: int = 60) -> DataFrame:
    """Volume-weighted average price per symbol and bar; null where the bar's volume is zero."""
    agg = (
        stored.withColumn("minute", utc_floor("trade_ts", bar_seconds))
        .groupBy("symbol", "minute")
        .agg(
            F.sum(notional()).alias("notional"),
            F.sum("volume").alias("volume"),
            F.count(F.lit(1)).alias("trades"),
        )
    )
    vwap = F.when(F.col("volume") != 0, F.col("notional") / F.col("volume"))
    return agg.select("symbol", "minute", vwap.alias("vwap"), "volume", "notional", "trades")


def in_time_range(df: DataFrame, ts_col: str, start: Column, end: Column) -> DataFrame:
    """Rows with ``start <= ts <= end``; a bare-column range reaches the Parquet scan."""
    return df.filter((F.col(ts_col) >= start) & (F.col(ts_col) <= end))


def price_change_summary(
    stored: DataFrame, as_of: str | _dt.datetime | Column, hours: int = 24
) -> DataFrame:
    """First and last price per symbol in ``[as_of - hours, as_of]`` and the change in percent."""
    end = to_utc_timestamp_literal(as_of)
    recent = in_time_range(stored, "trade_ts", lookback_start(as_of, hours * 3600), end)
    agg = recent.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("trades"),
        F.min_by("price", "trade_ts").alias("first_price"),
        F.max_by("price", "trade_ts").alias("last_price"),
    )
    change = F.when(
        F.col("first_price") != 0,
        (F.col("last_price") - F.col("first_price")) / F.col("first_price") * 100.0,
    )
    return agg.withColumn("change_pct", change)


def top_symbols_by_notional(
    stored: DataFrame, as_of: str | _dt.datetime | Column, hours: int = 24, k: int = 10
) -> DataFrame:
    """The ``k`` symbols with the largest traded value in the range, ranked 1..k.

    The per-symbol sums are small (one row per symbol), so the global ranking
    runs over them only.
    """
    end = to_utc_timestamp_literal(as_of)
    recent = in_time_range(stored, "trade_ts", lookback_start(as_of, hours * 3600), end)
    per_symbol = recent.groupBy("symbol").agg(
        F.sum(notional()).alias("notional"), F.count(F.lit(1)).alias("trades")
    )
    top = per_symbol.orderBy(F.col("notional").desc(), F.col("symbol").asc()).limit(k)
    w = Window.orderBy(F.col("notional").desc(), F.col("symbol").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "symbol", "notional", "trades")


def condition_code_counts(trades: DataFrame) -> DataFrame:
    """Per symbol and condition code, the number of trades whose list holds the code."""
    codes = trades.select(
        "symbol", F.explode(F.array_distinct(F.filter("trade_conditions", lambda c: c.isNotNull()))).alias("code")
    )
    return codes.groupBy("symbol", "code").agg(F.count(F.lit(1)).alias("trades"))
