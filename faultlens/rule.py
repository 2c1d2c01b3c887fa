"""Error classification and alert thresholds for incident detection."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from faultlens.functions.times import floor_time, shift_time

# Default monitor settings.
WINDOW = timedelta(seconds=30)
ALLOWED_LATENESS = timedelta(minutes=1)
LOOKBACK = timedelta(minutes=10)
SAMPLE_SIZE = 10
CONTEXT_CHUNKS = 2
DEFAULT_COLLECTION = "incident_runbooks"


@dataclass(frozen=True)
class AlertRule:
    """Flags a window as an incident when its error count and rate both strictly exceed their thresholds."""

    rate_threshold: float = 0.20
    count_threshold: int = 5
    error_status: int = 500
    window: timedelta = WINDOW

    def __post_init__(self) -> None:
        if not 0 <= self.rate_threshold <= 1:
            raise ValueError(
                f"rate_threshold is a share from 0 to 1, not {self.rate_threshold}"
            )
        if self.count_threshold < 0:
            raise ValueError("count_threshold must not be negative")
        if self.window <= timedelta(0):
            raise ValueError("window must be longer than zero")

    def is_error(self) -> Column:
        """Return whether an event has the error status and a non-null (possibly empty) message. Never null."""
        has_error_status = F.col("status_code").eqNullSafe(self.error_status)
        return has_error_status & F.col("error_message").isNotNull()

    def error_text(self) -> Column:
        """Return the error message for error events, and null otherwise."""
        return F.when(self.is_error(), F.col("error_message"))

    def fires(
        self, error_count_col: str = "error_count", total_count_col: str = "total_count"
    ) -> Column:
        """Return whether the error count and error rate both exceed their thresholds."""
        exceeds_count_threshold = F.col(error_count_col) > self.count_threshold
        return exceeds_count_threshold & (
            F.try_divide(error_count_col, total_count_col) > self.rate_threshold
        )

    def window_start(self, time_col: Column | str = "event_time") -> Column:
        return floor_time(time_col, self.window).alias("window_start")

    def window_end(self, time_col: Column | str = "window_start") -> Column:
        return shift_time(floor_time(time_col, self.window), self.window)


DEFAULT_RULE = AlertRule()
