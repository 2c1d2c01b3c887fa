"""Watermarks based on arrival time at the collector, so producer clock skew cannot advance them."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultlens.functions.times import format_interval, shift_time
from faultlens.sources.replay import is_end_of_input

# How far out of order, by arrival time, a source may emit its rows.
OUT_OF_ORDER_TOLERANCE = timedelta(seconds=5)


def arrived_within(lateness: timedelta) -> Column:
    """Check that ``event_time`` is set and the event arrived at most ``lateness`` after it. Never null."""
    return F.coalesce(
        F.col("received_at") <= shift_time("event_time", lateness), F.lit(False)
    )


def with_arrival_watermark(
    events: DataFrame,
    condition: Column,
    lateness: timedelta,
    tolerance: timedelta = OUT_OF_ORDER_TOLERANCE,
) -> DataFrame:
    """Filter events and add an ``event_time`` watermark ``lateness + tolerance`` behind ``received_at``.

    With a plain event-time watermark, one producer with a fast clock would cause on-time events from
    all other producers to be treated as late. Instead, arrival time advances the watermark, and the
    watermark metadata is copied to ``event_time`` so downstream operators expire state on that column.
    """
    watermarked = events.filter(condition | is_end_of_input()).withWatermark(
        "received_at", format_interval(lateness + tolerance)
    )
    watermark_metadata = watermarked.schema["received_at"].metadata
    return watermarked.withMetadata("event_time", watermark_metadata).drop(
        "received_at"
    )
