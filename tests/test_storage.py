"""Test that table writes are atomic and never modify or delete source data."""

import json
import re
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from roadlag.functions.clock import TimeWindow
from roadlag.plans.upkeep import repack_history
from roadlag.queries.network import shape_routes, shared_way_ranges
from roadlag.storage.paths import SharedPath, materialize, allocate_scratch_folder
from roadlag.storage.warehouse import CSV, Warehouse, upsert
from tests.builders import make_dataframe, make_report
from tests.compare import assert_same_rows, collect_sorted

SECONDS_PER_DAY = 86_400


def _make_reports(spark, *runs_and_days: tuple[int, int]):
    return make_dataframe(
        spark,
        "bus_position",
        [
            make_report(run_id, day * SECONDS_PER_DAY, 1, 2)
            for run_id, day in runs_and_days
        ],
    )


def _runs(table) -> list[int]:
    return [run_id for (run_id,) in collect_sorted(table.read(), "run_id")]


def test_append_and_replace_do_not_modify_source(spark, warehouse_of):
    warehouse = warehouse_of(bus_position=[make_report(1, 0, 1, 2)])
    source_path = Path(str(warehouse.source.folder), "bus_position.parquet")
    original_bytes = source_path.read_bytes()
    table = warehouse.table("bus_position")
    assert collect_sorted(table.append(_make_reports(spark, (2, 0))), "run_id") == [
        (2,)
    ]
    assert (
        _runs(table)
        == _runs(Warehouse(spark, str(warehouse.folder)).table("bus_position"))
        == [1, 2]
    )
    table.replace(table.read().filter("run_id = 2"))
    assert _runs(table) == [2]
    assert source_path.read_bytes() == original_bytes


def test_warehouse_can_use_another_warehouse_as_source(spark, warehouse_of, tmp_path):
    upstream = warehouse_of(bus_position=[make_report(1, 0, 1, 2)])
    upstream.table("bus_position").append(_make_reports(spark, (2, 0)))
    downstream = Warehouse(spark, str(tmp_path / "second"), str(upstream.folder))
    downstream.table("bus_position").append(_make_reports(spark, (3, 0)))
    assert (
        _runs(upstream.table("bus_position")),
        _runs(downstream.table("bus_position")),
    ) == ([1, 2], [1, 2, 3])


def test_warehouse_persists_source_and_rejects_conflicting_source(
    spark, warehouse_of, tmp_path
):
    warehouse = warehouse_of(bus_position=[make_report(1, 0, 1, 2)])
    warehouse.remember_source()
    assert _runs(
        Warehouse.scratch(spark, str(warehouse.folder)).table("bus_position")
    ) == [1]
    with pytest.raises(ValueError, match="already starts from"):
        Warehouse(spark, str(warehouse.folder), str(tmp_path)).remember_source()


def test_interrupted_or_failed_write_preserves_existing_rows(
    spark, warehouse_of, stopped_before
):
    table = warehouse_of().table("numbers")
    table.replace(spark.range(3))
    with stopped_before("numbers"):
        table.replace(spark.range(10, 20))
    with pytest.raises(Exception, match="bad row"):
        table.append(
            spark.range(9).selectExpr("if(id = 8, raise_error('bad row'), id) AS id")
        )
    assert collect_sorted(table.read()) == [(0,), (1,), (2,)]
    assert len(table.unused_paths()) == 2 and not set(table.unused_paths()) & set(
        table.paths()
    )


def test_idempotency_key_prevents_duplicate_append(spark, warehouse_of):
    table = warehouse_of().table("numbers")
    table.append(spark.range(1), once=("stream", "7"))
    table.append(spark.range(1, 2))
    assert collect_sorted(table.append(spark.range(50), once=("stream", "7"))) == [(0,)]
    table.append(spark.range(2, 3), once=("stream", "8"))
    assert collect_sorted(table.read()) == [(0,), (1,), (2,)]


def test_read_and_upsert_touch_only_relevant_partitions(spark, warehouse_of):
    warehouse = warehouse_of()
    table = warehouse.table("bus_position")
    table.replace(_make_reports(spark, (1, 0), (2, 1), (3, 1), (4, 2)))
    second_day_df = warehouse.read(
        "bus_position", TimeWindow.of_day(date(2017, 12, 14))
    )
    assert all("hour=2017-12-14T17" in path for path in second_day_df.inputFiles())

    unaffected_paths = {path for path in table.paths() if "2017-12-14" not in path}
    updates_df = _make_reports(spark, (5, 1))
    upsert(
        table,
        updates_df,
        ["run_id"],
        outdated=_make_reports(spark, (2, 1)),
        only=table.layout.partitions_of(updates_df),
    )
    assert _runs(table) == [1, 3, 4, 5]
    assert unaffected_paths < set(table.paths())


def test_upsert_with_only_new_keys_does_not_rewrite_files(spark, warehouse_of):
    table = warehouse_of().table("numbers")
    upsert(table, spark.range(2), ["id"])
    original_paths = table.paths()
    upsert(table, spark.range(2, 3), ["id"])
    assert table.paths()[:-1] == original_paths and collect_sorted(table.read()) == [
        (0,),
        (1,),
        (2,),
    ]


def test_source_partitioned_by_day_is_pruned(spark, warehouse_of, tmp_path):
    folder = tmp_path / "by day" / "bus_position.parquet"
    _make_reports(spark, (1, 0), (2, 1)).selectExpr(
        "*", "date(datetime) AS day"
    ).write.parquet(str(folder), partitionBy="day")
    # Add a corrupt file so the read fails unless this partition is pruned.
    (folder / "day=2017-12-13" / "broken.parquet").write_text("not Parquet")
    warehouse = warehouse_of(str(folder.parent))
    warehouse.table("bus_position").append(_make_reports(spark, (3, 1)))
    assert collect_sorted(
        warehouse.read("bus_position", TimeWindow.of_day(date(2017, 12, 14))), "run_id"
    ) == [(2,), (3,)]


def test_compaction_merges_appends_and_source_data_without_changing_rows(
    spark, warehouse_of
):
    warehouse = warehouse_of(
        bus_position=[make_report(8, SECONDS_PER_DAY, 1, 2), make_report(9, 0, 1, 2)]
    )
    table = warehouse.table("bus_position")
    for run_id in range(3):
        table.append(_make_reports(spark, (run_id, 0)))
    repack_history(warehouse, TimeWindow.of_day(date(2017, 12, 13)))
    assert _runs(table) == [0, 1, 2, 8, 9]
    assert (len(table.paths()), len(table.unused_paths())) == (2, 3)


def test_uncommitted_rows_are_invisible_to_spark_and_external_readers(
    spark, warehouse_of, stopped_before
):
    table = warehouse_of().table("bus_position")
    table.replace(_make_reports(spark, (1, 0), (2, 1)))
    with stopped_before("bus_position"):
        table.replace(_make_reports(spark, (3, 0), (4, 2)), only=["2017-12-13T17"])
    assert _runs(table) == [1, 2]
    table.replace(_make_reports(spark, (5, 1), (6, 2)), only=["2017-12-14T17"])
    assert _runs(table) == [1, 5, 6]
    assert [
        run_id
        for path in table.paths()
        for run_id in pq.read_table(path)["run_id"].to_pylist()
    ] == [1, 5, 6]


def test_version_lookup_stays_cheap_after_a_day_of_commits(
    spark, warehouse_of, monkeypatch
):
    warehouse = warehouse_of()
    warehouse.table("numbers").append(spark.range(3))
    versions_dir = Path(str(warehouse.folder), "numbers", "_versions")
    first_manifest = json.loads((versions_dir / "000000001.json").read_text())
    for version in range(2, 17_281):
        (versions_dir / f"{version:09d}.json").write_text(
            json.dumps({**first_manifest, "number": version})
        )
    probed_paths = []
    original_exists = SharedPath.exists
    table = warehouse.table("numbers")
    with monkeypatch.context() as patch:
        patch.setattr(
            SharedPath,
            "exists",
            lambda path: probed_paths.append(path) or original_exists(path),
        )
        patch.delattr(SharedPath, "names")
        assert table.read().count() == 3 and len(probed_paths) < 60
        probed_paths.clear()
        assert table.read().count() == 3 and len(set(map(str, probed_paths))) == 1
    table.append(spark.range(1))
    assert (versions_dir / "000017281.json").exists()


def test_batch_read_lists_only_its_hour_and_scan_uses_partition_filters(
    spark, warehouse_of, capsys
):
    table = warehouse_of().table("bus_position")
    table.replace(
        make_dataframe(
            spark,
            "bus_position",
            [
                make_report(*run_and_offset, 1, 2)
                for run_and_offset in enumerate((-1, 0, 3599, 3600))
            ],
        )
    )
    same_hour_df = table.read(
        table.layout.partitions_of(
            make_dataframe(spark, "bus_position", [make_report(9, 300, 1, 2)])
        )
    )
    assert (
        collect_sorted(same_hour_df, "run_id") == [(1,), (2,)]
        and len(same_hour_df.inputFiles()) == 1
    )
    table.scan().filter("hour > '2017-12-13T17'").explain("formatted")
    assert re.search(
        r"PartitionFilters: (?=.*write_num)(?=.*hour\S* > 2017-12-13T17)",
        capsys.readouterr().out,
    )


def test_missing_table_raises_on_read_but_not_on_read_or_empty(spark, tmp_path):
    table = Warehouse(spark, str(tmp_path)).table("roads")
    with pytest.raises(FileNotFoundError):
        table.read()
    assert table.read_or_empty().select("way_id").count() == 0


def test_two_writers_cannot_commit_the_same_version(spark, tmp_path):
    version_path = SharedPath(spark, str(tmp_path)) / "1.json"
    version_path.create_text("first")
    with pytest.raises(FileExistsError):
        version_path.create_text("second")
    assert version_path.read_text() == "first"


def test_csv_round_trip_is_lossless(spark, warehouse_of):
    texts = [
        None,
        "",
        " a ",
        "\\N",
        "null",
        '"',
        '""',
        "a\r\nb",
        "a\rb",
        "a\nb",
        "#x",
        "é\\",
        ",",
        "\ufeffx",
        "\t",
    ]
    rows = [
        (value, 0.1 + n / 3, datetime(2017, 3, 12, 2, 30, n, n))
        for n, value in enumerate(texts)
    ]
    written_df = (
        warehouse_of()
        .table("export", CSV)
        .replace(make_dataframe(spark, "text string, x double, t timestamp_ntz", rows))
    )
    assert_same_rows(written_df, rows)


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3), "test")
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_can_read_but_not_write(
    spark, tiny_data, monkeypatch, master
):
    monkeypatch.setattr(spark.conf, "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", master)
    assert (
        shape_routes(spark, tiny_data).count() > 0
        and shared_way_ranges(spark, tiny_data).count() > 0
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        allocate_scratch_folder(spark, "test")
