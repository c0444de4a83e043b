"""Arithmetic on local timestamps (`timestamp_ntz`), independent of the session time zone."""

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

# Peak traffic periods. Both bounds are inclusive.
PEAK_PERIODS = {"am": (time(6, 30), time(10, 0)), "pm": (time(15, 30), time(19, 30))}


@dataclass(frozen=True)
class TimeWindow:
    """A local time range with inclusive start and end."""

    start: datetime
    end: datetime

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"the window ends at {self.end}, before its start at {self.start}"
            )

    @classmethod
    def of_day(
        cls, day: date, start: time = time.min, end: time = time(23, 59, 59)
    ) -> "TimeWindow":
        """Create a window between two times on `day`, covering the whole day by default."""
        return cls(datetime.combine(day, start), datetime.combine(day, end))

    def days(self) -> list[date]:
        """Return the calendar days that overlap the window."""
        start_date = self.start.date()
        return [
            start_date + timedelta(days=n)
            for n in range((self.end.date() - start_date).days + 1)
        ]

    def hours(self) -> list[str]:
        """The clock hours that the window touches, such as `2017-12-13T17`."""
        hours = (f"{day}T{hour:02d}" for day in self.days() for hour in range(24))
        return [
            hour
            for hour in hours
            if self.start.isoformat()[:13] <= hour <= self.end.isoformat()[:13]
        ]

    def contains(self, timestamp: str = "datetime") -> str:
        """Return a predicate that checks whether `timestamp` is within the window."""
        return f"({timestamp} >= TIMESTAMP_NTZ '{self.start}' AND {timestamp} <= TIMESTAMP_NTZ '{self.end}')"


def seconds_between(start: str, end: str) -> str:
    """Return elapsed seconds as a double, including the fractional part."""
    return f"double(CAST({end} - {start} AS decimal(18,6)))"


def whole_seconds_between(start: str, end: str) -> str:
    """Return elapsed seconds truncated to an integer."""
    return f"bigint({end} - {start})"


def descending_time_key(timestamp: str) -> str:
    """Return a sort key that decreases as `timestamp` increases, for mixing ascending and descending fields."""
    return f"(TIMESTAMP_NTZ '1970-01-01 00:00:00' - {timestamp})"


def floor_time(timestamp: str, seconds: int) -> str:
    """Round `timestamp` down to the start of its bucket, using buckets of `seconds` aligned to midnight."""
    bucket = (
        f"{whole_seconds_between(_start_of_day(timestamp), timestamp)} div {seconds}"
    )
    return f"({_start_of_day(timestamp)} + ({bucket}) * INTERVAL {seconds} SECONDS)"


def peak_period(timestamp: str) -> str:
    """Return the name of the peak period containing `timestamp`, or null if it is off-peak."""
    time_of_day = f"({timestamp} - {_start_of_day(timestamp)})"
    cases = " ".join(
        f"WHEN {time_of_day} >= INTERVAL '{start}' HOUR TO SECOND"
        f" AND {time_of_day} <= INTERVAL '{end}' HOUR TO SECOND THEN '{name}'"
        for name, (start, end) in PEAK_PERIODS.items()
    )
    return f"CASE {cases} END"


def _start_of_day(timestamp: str) -> str:
    return f"CAST(date({timestamp}) AS timestamp_ntz)"
