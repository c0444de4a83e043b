"""Primary and foreign key checks for a schedule, whose CSV files do not enforce them. IDs are scoped to their bundle."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from roadlag.functions import not_null
from roadlag.operators.skew import lookup


class Constraints(NamedTuple):
    """A table's primary key and its required and optional parents. Foreign keys use the parent's key column names."""

    key: list[str]
    parents: tuple[str, ...] = ()
    optional_parents: tuple[str, ...] = ()


# Parents come before their children.
CONSTRAINTS: Mapping[str, Constraints] = {
    "agency": Constraints(["agency_id"]),
    "calendar": Constraints(["service_id"]),
    "stops": Constraints(["stop_id"]),
    "routes": Constraints(["route_id"], optional_parents=("agency",)),
    "trips": Constraints(["trip_id"], ("routes", "calendar")),
    "stop_times": Constraints(["trip_id", "stop_sequence"], ("trips", "stops")),
}


def validate_records(
    table: str, df: DataFrame, validated_parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Deduplicate a table and check its primary and foreign keys, adding n_copies and status.

    The status is the first that applies: 'missing_key' for a null in the primary key or a required foreign key,
    'key_clash' if a different record has the same key, 'orphan' if a referenced parent record does not exist,
    'parent_dropped' if all matching records of a parent were rejected, otherwise 'kept'.
    """
    key, required, optional = CONSTRAINTS[table]
    records = df.groupBy(*df.columns).agg(expr("count(*) AS n_copies"))
    key_conflicts = (
        records.groupBy("bundle_id", *key)
        .agg(expr("count(*) > 1 AS clashes"))
        .filter("clashes")
    )
    records = lookup(records, key_conflicts, [*key, "bundle_id"], "left")
    for parent in (*required, *optional):
        foreign_key = [*CONSTRAINTS[parent].key, "bundle_id"]
        parent_df = (
            validated_parents[parent]
            .groupBy(*foreign_key)
            .agg(expr(f"any(status = 'kept') AS keeps_{parent}"))
        )
        records = lookup(records, parent_df, foreign_key, "left")
    parent_checks = [
        *(f"keeps_{parent}" for parent in required),
        *(
            f"keeps_{parent} OR NOT {not_null(*CONSTRAINTS[parent].key)}"
            for parent in optional
        ),
    ]
    status = f"""CASE
        WHEN NOT {not_null(*key, *(name for parent in required for name in CONSTRAINTS[parent].key))} THEN 'missing_key'
        WHEN clashes THEN 'key_clash'
        WHEN {" OR ".join(f"({check}) IS NULL" for check in parent_checks) or "false"} THEN 'orphan'
        WHEN {" OR ".join(f"NOT ({check})" for check in parent_checks) or "false"} THEN 'parent_dropped'
        ELSE 'kept'
    END"""
    return records.selectExpr(*df.columns, "n_copies", f"{status} AS status")


def with_dated_services(calendar: DataFrame, calendar_dates: DataFrame) -> DataFrame:
    """Add the services in calendar_dates to the validated calendar as 'kept', for use as a parent table."""
    service_key = ["bundle_id", "service_id"]
    return calendar.select(*service_key, "status").union(
        calendar_dates.selectExpr(*service_key, "'kept'")
    )


def get_rejected_records(table: str, validated_df: DataFrame) -> DataFrame:
    """Return a validated table's rejected records with their content as JSON. Each extra copy has status 'repeat'."""
    content = ", ".join(
        name
        for name in validated_df.columns
        if name not in ("bundle_id", "n_copies", "status", "the_geom")
    )
    return (
        validated_df.filter("n_copies > 1 OR status != 'kept'")
        .selectExpr(
            "*", "explode(sequence(if(status = 'kept', 2L, 1L), n_copies)) AS copy"
        )
        .selectExpr(
            "bundle_id",
            f"'{table}' AS table_name",
            "if(copy > 1, 'repeat', status) AS status",
            f"to_json(struct({content})) AS content",
        )
    )


def count_by_status(table: str, validated_df: DataFrame) -> DataFrame:
    """Count records by bundle and validation status."""
    return (
        validated_df.selectExpr(
            "bundle_id", "stack(2, status, 1L, 'repeat', n_copies - 1) AS (status, n)"
        )
        .filter("n > 0")
        .groupBy("bundle_id", lit(table).alias("table_name"), "status")
        .agg(F.sum("n").alias("n_records"))
    )
