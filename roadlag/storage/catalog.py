"""Register tables in the Spark catalog as external Parquet tables that any SQL tool can query."""

from collections.abc import Iterator, Mapping

from roadlag.schemas import to_ddl
from roadlag.storage.paths import SharedPath
from roadlag.storage.table import Table


def register(database: str, folder: SharedPath, tables: Mapping[str, Table]) -> None:
    """Register each table's current files as `database`.<name>. Tables must be written by `replace`, never `append`.

    The DDL is idempotent and is also saved as the next `catalog/<number>.sql` in `folder`, for sessions that do not
    share a metastore. Raises ValueError if a name belongs to a managed table or a view, whose files or definition
    must not be modified.
    """
    spark = folder.spark
    schema = f"`{database.replace('`', '``')}`"
    statements = [
        f"CREATE DATABASE IF NOT EXISTS {schema} LOCATION {_quote_literal((folder / 'database').absolute())}"
    ]
    for name, table in tables.items():
        name = f"{schema}.{name}"
        if (
            spark.catalog.tableExists(name)
            and spark.catalog.getTable(name).tableType != "EXTERNAL"
        ):
            raise ValueError(f"{name} exists and is not an external table")
        statements += _generate_ddl_statements(name, table)
    ddl_dir = folder / "catalog"
    (ddl_dir / f"{len(ddl_dir.names('*.sql')) + 1:06d}.sql").create_text(
        "".join(f"{sql};\n" for sql in statements)
    )
    for statement in statements:
        spark.sql(statement)


def _generate_ddl_statements(name: str, table: Table) -> Iterator[str]:
    spark = table.folder.spark
    columns = to_ddl(dict(table.read().dtypes))
    paths = [SharedPath(spark, path).absolute() for path in table.paths()]
    if not table.layout.partition:
        (location,) = map(_quote_literal, paths)
        yield f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet LOCATION {location}"
        yield f"ALTER TABLE {name} SET LOCATION {location}"
        return
    location = _quote_literal(table.folder.absolute())
    yield f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet PARTITIONED BY (day date) LOCATION {location}"
    location_by_day = {
        path.split("/")[-2].removeprefix("day="): _quote_literal(path) for path in paths
    }
    if location_by_day:
        partition_specs = " ".join(
            f"PARTITION (day = '{day}') LOCATION {path}"
            for day, path in location_by_day.items()
        )
        yield f"ALTER TABLE {name} ADD IF NOT EXISTS {partition_specs}"
    if spark.catalog.tableExists(name):
        for (partition,) in spark.sql(f"SHOW PARTITIONS {name}").toLocalIterator():
            day = partition.removeprefix("day=")
            if day in location_by_day:
                yield f"ALTER TABLE {name} PARTITION (day = '{day}') SET LOCATION {location_by_day[day]}"
            else:
                yield f"ALTER TABLE {name} DROP IF EXISTS PARTITION (day = '{day}')"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
