"""Jobs over landed JSON feed frames: parsing, validation, normalization and reject counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradestream.operators import quality
from tradestream.operators.trades import explode_trades, normalize_trades
from tradestream.plans import common as c
from tradestream.sources.frames import distinct_frames, parse_frames, validate_frames


def parse_frames_job(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct frame that is a JSON object, with its ``data`` array and ``type``."""
    frames = distinct_frames(c.frames(spark, root)).select("frame_id", "frame")
    return parse_frames(frames)


def validate_frames_job(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct frame accepted or rejected with the first reason, and its trade count."""
    frames = distinct_frames(c.frames(spark, root)).select("frame_id", "frame")
    return validate_frames(frames).select("frame_id", "accepted", "reject_reason", "trades")


def accepted_frame_trades(frames: DataFrame) -> DataFrame:
    """Typed trade rows of accepted frames, keyed by frame id and position."""
    accepted = validate_frames(frames.select("frame_id", "frame")).filter("accepted")
    exploded = explode_trades(accepted, keep=["frame_id"])
    return normalize_trades(exploded, keep=["frame_id", "pos"])


def normalize_trades_job(spark: SparkSession, root: str) -> DataFrame:
    """Typed trade rows straight from accepted frames, without the binary log."""
    return accepted_frame_trades(distinct_frames(c.frames(spark, root)))


def frame_reject_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Rejected frames per hour of arrival and reason."""
    return quality.frame_reject_report(distinct_frames(c.frames(spark, root)))
