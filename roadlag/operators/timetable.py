"""Expand GTFS calendars and frequencies into dated departures. IDs are scoped to a bundle."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from roadlag.functions import exprs, not_null
from roadlag.operators.skew import lookup, get_parallelism

ROUTE_DAY = ["bundle_id", "route_id", "service_date"]

# Maximum number of departures per route and day to collect into a single array.
MAX_LIST_SIZE = 100_000

_SERVICE_KEY = ["bundle_id", "service_id"]
_TRIP_KEY = ["bundle_id", "trip_id"]


def expand_service_dates(calendar: DataFrame, calendar_dates: DataFrame) -> DataFrame:
    """Return each service's distinct dates: its calendar weekdays plus added dates, minus removed dates."""
    weekdays = "array(monday, tuesday, wednesday, thursday, friday, saturday, sunday)"
    regular_dates = (
        calendar.selectExpr(
            "*",
            f"{_parse_date('start_date')} AS first",
            f"{_parse_date('end_date')} AS last",
        )
        .filter("first <= last")
        .selectExpr("*", "explode(sequence(first, last)) AS service_date")
        .filter(f"{weekdays}[weekday(service_date)] = 1")
        .selectExpr(*_SERVICE_KEY, "service_date", "1 AS exception_type")
    )
    return (
        regular_dates.unionByName(
            calendar_dates.selectExpr(
                *_SERVICE_KEY,
                f"{_parse_date('date')} AS service_date",
                "exception_type",
            )
        )
        .filter(
            f"{not_null('service_id', 'service_date')} AND exception_type IN (1, 2)"
        )
        .groupBy(*_SERVICE_KEY, "service_date")
        .agg(*exprs("max(exception_type) = 1 AS runs"))
        .filter("runs")
        .drop("runs")
    )


def build_trip_departures(stop_times: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Return each trip's departures (seconds since midnight) and duration. Frequencies override the trip's departure."""
    trip_spans = (
        stop_times.groupBy(*_TRIP_KEY)
        .agg(
            *exprs(
                f"min({_parse_time_seconds('departure_time')}) AS first",
                f"max({_parse_time_seconds('arrival_time')}) AS last",
            )
        )
        .filter("first < last")
    )
    frequency_departures = (
        frequencies.selectExpr(
            *_TRIP_KEY,
            f"{_parse_time_seconds('start_time')} AS start",
            f"{_parse_time_seconds('end_time')} AS stop",
            "try_cast(headway_secs AS bigint) AS headway",
        )
        .filter(f"{not_null('start', 'stop')} AND headway > 0")
        .selectExpr(
            *_TRIP_KEY,
            "if(start < stop, sequence(start, stop - 1, headway), array()) AS times",
        )
    )
    return trip_spans.join(frequency_departures, _TRIP_KEY, "left").selectExpr(
        *_TRIP_KEY,
        "explode(coalesce(times, array(first))) AS departure",
        "last - first AS duration",
    )


def expand_departures_by_date(
    trips: DataFrame, departures: DataFrame, service_dates: DataFrame
) -> DataFrame:
    """Return one row per route, service_date, trip and departure, with its duration.

    Departures and dates are deduplicated and repartitioned before the explode, so the expanded rows are never
    shuffled. The output is clustered by route.
    """
    calendar_key = ["bundle_id", "services"]
    sort_columns = ["bundle_id", "route_id", "year", "departure", "trip_id"]
    trip_services = (
        trips.filter("route_id IS NOT NULL")
        .groupBy(*_TRIP_KEY, "route_id")
        .agg(*exprs("sort_array(collect_set(service_id)) AS services"))
    )
    dates_by_year = (
        trip_services.select(*calendar_key)
        .distinct()
        .selectExpr("*", "explode(services) AS service_id")
        .transform(lookup, service_dates, _SERVICE_KEY)
        .groupBy(*calendar_key, *exprs("year(service_date) AS year"))
        .agg(*exprs("sort_array(collect_set(service_date)) AS days"))
    )
    return (
        lookup(
            lookup(trip_services, departures.distinct(), _TRIP_KEY),
            dates_by_year,
            calendar_key,
        )
        .select(*sort_columns, "duration", "days")
        .repartitionByRange(get_parallelism(trips.sparkSession), *sort_columns)
        .sortWithinPartitions(*sort_columns)
        .selectExpr("*", "explode(days) AS service_date")
        .select(*ROUTE_DAY, "trip_id", "departure", "duration")
    )


def summarise_planned_service(
    departures: DataFrame, max_list_size: int = MAX_LIST_SIZE
) -> DataFrame:
    """Compute the departure count, service seconds, first and last departure, and peak vehicles per route and day.

    Each group is shuffled as a few arrays rather than as individual rows. Skewed groups with more than
    `max_list_size` departures are aggregated per second instead, which gives the same result.
    """
    skewed_keys = broadcast(
        departures.groupBy(*ROUTE_DAY).count().filter(f"count > {max_list_size}")
    )
    unskewed_summary = _aggregate_service_from_lists(
        departures.join(skewed_keys, ROUTE_DAY, "left_anti")
    )
    return unskewed_summary.unionByName(
        _aggregate_service_from_seconds(
            departures.join(skewed_keys, ROUTE_DAY, "left_semi")
        )
    )


def _aggregate_service_from_lists(departures: DataFrame) -> DataFrame:
    """Aggregate service metrics with a sweep line over each route's daily events.

    Events are encoded as 2 * second, plus 1 for a departure, so arrivals sort first within the same second.
    """
    events = departures.selectExpr(
        *ROUTE_DAY,
        "2L * departure + 1 AS leaves",
        "2L * (departure + duration) AS arrives",
        "duration",
    )
    schema_template = events.selectExpr(
        *ROUTE_DAY,
        "array(leaves) AS leaves",
        "array(arrives) AS arrives",
        "bigint(duration)",
    )
    peak_vehicles_expr = """aggregate(
        sort_array(leaves || arrives),
        struct(0L AS now, 0L AS peak),
        (fleet, event) -> struct(fleet.now + 2 * (event & 1) - 1 AS now, greatest(fleet.peak, fleet.now) AS peak)
    ).peak"""
    return (
        events.mapInArrow(_collect_events, schema_template.schema)
        .groupBy(*ROUTE_DAY)
        .agg(
            *exprs(
                "flatten(collect_list(leaves)) AS leaves",
                "flatten(collect_list(arrives)) AS arrives",
                "sum(duration) AS service_seconds",
            )
        )
        .selectExpr(
            *ROUTE_DAY,
            "bigint(size(leaves)) AS n_departures",
            "service_seconds",
            "shiftright(array_min(leaves), 1) AS first_departure",
            "shiftright(array_max(leaves), 1) AS last_departure",
            f"{peak_vehicles_expr} AS peak_vehicles",
        )
    )


def _collect_events(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate each batch's events by route and day. `collect_list` alone would sort the whole partition."""
    aggregations = [("leaves", "list"), ("arrives", "list"), ("duration", "sum")]
    for batch in batches:
        grouped = (
            pa.table(batch)
            .group_by(ROUTE_DAY, use_threads=False)
            .aggregate(aggregations)
        )
        yield from grouped.select(
            [*ROUTE_DAY, *map("_".join, aggregations)]
        ).rename_columns(batch.schema.names).to_batches()


def _aggregate_service_from_seconds(departures: DataFrame) -> DataFrame:
    """Aggregate service metrics from per-second totals, which limits each window sort to one row per second."""
    events_expr = "stack(2, departure, 1, duration, departure + duration, -1, 0L) AS (moment, change, duration)"
    return (
        departures.selectExpr(*ROUTE_DAY, events_expr)
        .groupBy(*ROUTE_DAY, "moment")
        .agg(
            *exprs(
                "sum(change) AS change",
                "count_if(change > 0) AS leaving",
                "sum(duration) AS duration",
            )
        )
        .selectExpr(
            "*",
            f"sum(change) OVER (PARTITION BY {', '.join(ROUTE_DAY)} ORDER BY moment) AS under_way",
        )
        .filter("leaving > 0")
        .groupBy(*ROUTE_DAY)
        .agg(
            *exprs(
                "sum(leaving) AS n_departures",
                "sum(duration) AS service_seconds",
                "min(moment) AS first_departure",
                "max(moment) AS last_departure",
                "max(under_way) AS peak_vehicles",
            )
        )
    )


def _parse_date(column: str) -> str:
    return rf"try_cast(regexp_replace(regexp_substr({column}, r'^\d{{8}}\z'), '(....)(..)', '$1-$2-') AS date)"


def _parse_time_seconds(column: str) -> str:
    """Return a SQL expression that parses H:MM:SS into seconds, or null if malformed. Hours may exceed 24."""
    hours = f"try_cast(left({column}, length({column}) - 6) AS int)"
    total_seconds = f"3600L * {hours} + 60 * try_cast(substr({column}, -5, 2) AS int) + try_cast(right({column}, 2) AS int)"
    return rf"if({column} RLIKE r'^\d+:[0-5]\d:[0-5]\d\z', {total_seconds}, NULL)"
