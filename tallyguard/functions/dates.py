"""Strict date and time parsing, and timestamp arithmetic independent of the session time zone.

All timestamps in the library are ``timestamp_ntz`` in UTC. Malformed input parses to null.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = 3600
DAY = 24 * HOUR

_YEAR_PATTERN = r"((?!0000)\d{4})"
_TIME_OF_DAY_PATTERN = r"\A([01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"
_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


@dataclass(frozen=True)
class DateFormat:
    """A date format: a regex (``shape``) and an optional rewrite to year-first (``reorder``)."""

    name: str
    shape: str
    reorder: str | None = None

    def read(self, text: Column) -> Column:
        """Parse ``text``, returning null unless it fully matches the format and is a valid date."""
        anchored_pattern = rf"\A{self.shape}\z"
        year_first = (
            F.regexp_replace(text, anchored_pattern, self.reorder)
            if self.reorder
            else text
        )
        return F.when(text.rlike(anchored_pattern), year_first.try_cast("date"))


YEAR_FIRST = DateFormat("yyyy-MM-dd", _YEAR_PATTERN + r"-(\d\d)-(\d\d)")
DAY_FIRST = DateFormat("dd-MM-yyyy", r"(\d\d)-(\d\d)-" + _YEAR_PATTERN, "$3-$2-$1")
UNPADDED_YEAR_FIRST = DateFormat("yyyy-M-d", _YEAR_PATTERN + r"-(\d\d?)-(\d\d?)")
UNPADDED_DAY_FIRST = DateFormat(
    "d-M-yyyy", r"(\d\d?)-(\d\d?)-" + _YEAR_PATTERN, "$3-$2-$1"
)
UNPADDED_MONTH_FIRST = DateFormat(
    "M-d-yyyy", r"(\d\d?)-(\d\d?)-" + _YEAR_PATTERN, "$3-$1-$2"
)


def parse_date(column: str, *formats: DateFormat) -> Column:
    """Parse the column using the first of ``formats`` that yields a valid date."""
    return F.coalesce(*[fmt.read(F.col(column)) for fmt in formats])


def detect_date_format(column: str, *formats: DateFormat) -> Column:
    """Return the name of the format that `parse_date` uses for the value."""
    return F.coalesce(
        *[F.when(fmt.read(F.col(column)).isNotNull(), fmt.name) for fmt in formats]
    )


def parse_timestamp(date_column: str, time_column: str) -> Column:
    """Parse a ``yyyy-MM-dd`` column and an ``HH:mm:ss`` column into a single timestamp."""
    date = F.col(date_column)
    time = F.col(time_column)
    is_well_formed = date.rlike(rf"\A{YEAR_FIRST.shape}\z") & time.rlike(
        _TIME_OF_DAY_PATTERN
    )
    return F.when(
        is_well_formed, F.concat(date, F.lit(" "), time).try_cast("timestamp_ntz")
    )


def instant(text: str) -> Column:
    """Return a timestamp literal. A date without a time resolves to the start of that day."""
    return F.lit(text).cast("timestamp_ntz")


def _seconds_since_epoch(timestamp_column: str) -> Column:
    return (F.col(timestamp_column) - F.expr(_EPOCH)).cast("decimal(18,6)")


def epoch_second(timestamp_column: str) -> Column:
    """Convert a timestamp to seconds since the Unix epoch, rounded down."""
    return F.floor(_seconds_since_epoch(timestamp_column)).cast("long")


def epoch_microsecond(timestamp_column: str) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return (_seconds_since_epoch(timestamp_column) * 1_000_000).cast("long")


def from_epoch_microsecond(microseconds: Column) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return F.expr(_EPOCH) + F.expr("INTERVAL '0.000001' SECOND") * microseconds


def interval_seconds(seconds: int) -> Column:
    """Return an interval literal for timestamp arithmetic."""
    return F.expr(f"INTERVAL '{seconds:d}' SECOND")


def arrived_within(
    event_column: str, arrival_column: str, max_delay_seconds: int
) -> Column:
    """Check that the arrival time is 0 to ``max_delay_seconds`` after the event time, inclusive."""
    return F.col(arrival_column).between(
        F.col(event_column), F.col(event_column) + interval_seconds(max_delay_seconds)
    )
