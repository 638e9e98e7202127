"""UTC date and time arithmetic on epoch integers, unaffected by DST and the session time zone."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType

HOUR = timedelta(hours=1)
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MS_PER_DAY = SECONDS_PER_DAY * 1_000
US_PER_HOUR = SECONDS_PER_HOUR * 1_000_000
US_PER_DAY = SECONDS_PER_DAY * 1_000_000

# 10000-01-01 00:00:00 UTC, the exclusive upper bound for SQL dates and most clients.
END_OF_CALENDAR_MS = 253_402_300_800_000
# The first epoch millisecond that overflows a 64-bit microsecond timestamp.
END_OF_TIMESTAMPS_MS = 2**63 // 1_000 + 1


def floor_div(value: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def as_utc_timestamp(df: DataFrame, column: str) -> Column:
    """Return a column as a timestamp, interpreting DATE and TIMESTAMP_NTZ values as UTC."""
    if not isinstance(df.schema[column].dataType, DateType | TimestampNTZType):
        return F.col(column)
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.timestamp_micros(
        F.timestamp_diff("MICROSECOND", epoch, F.col(column).cast("timestamp_ntz"))
    )


def to_epoch_hour(time: Column | str) -> Column:
    """Convert a timestamp to hours since the Unix epoch, rounded down."""
    return floor_div(F.unix_seconds(time), SECONDS_PER_HOUR)


def hour_start(epoch_hour: Column) -> Column:
    """Return the start timestamp of an epoch hour."""
    return F.timestamp_seconds(epoch_hour * SECONDS_PER_HOUR)


def microseconds(length: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return length // timedelta(microseconds=1)


def to_window_index(time: Column | str, length: timedelta) -> Column:
    """Return the index of the tumbling window that contains ``time``, counted from the Unix epoch."""
    if length <= timedelta(0):
        raise ValueError("the length of a window must be positive")
    return floor_div(F.unix_micros(time), microseconds(length))


def window_start(window_index: Column, length: timedelta) -> Column:
    """Return the start timestamp of the tumbling window with the given index."""
    return F.timestamp_micros(window_index * microseconds(length))


def date_from_epoch_day(epoch_day: Column) -> Column:
    """Convert days since the Unix epoch to a date."""
    return F.date_from_unix_date(epoch_day.cast("int"))


def to_utc_date(time: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_epoch_day(floor_div(F.unix_seconds(time), SECONDS_PER_DAY))


def to_utc_month(time: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(to_utc_date(time), "month")


def timestamp_from_ms(epoch_ms: Column, end_ms: int = END_OF_CALENDAR_MS) -> Column:
    """Convert epoch milliseconds to a timestamp; null at or after ``end_ms`` (by default, after year 9999)."""
    return F.when(epoch_ms < end_ms, F.timestamp_millis(epoch_ms))


def timestamp_from_us(epoch_us: Column) -> Column:
    """Convert epoch microseconds to a timestamp; null after year 9999."""
    return F.when(epoch_us < END_OF_CALENDAR_MS * 1_000, F.timestamp_micros(epoch_us))
