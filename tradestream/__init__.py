"""tradestream: market-trade analytics on Spark.

Parses and validates JSON feed frames and binary Avro trade messages, flattens
them into typed trade rows, keeps a keyed trade table and the running and
windowed per-symbol means of trade value, and answers the time-series queries
that live dashboards run.  Every operator is a plain ``DataFrame -> DataFrame``
function, so batch tables and Structured Streaming share one implementation.
"""

__version__ = "0.1.0"
