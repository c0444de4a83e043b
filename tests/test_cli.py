"""Tests for the CLI, including an end-to-end run from synthetic raw files to hotspots."""

import inspect
import json
from pathlib import Path

import pytest

from roadlag import cli
from roadlag.storage.warehouse import Warehouse
from tests.builders import entry, make_extract
from tests.compare import collect_sorted
from tests.main_street import REPORTS, VERTICES

EVENING = ["--start", "2017-12-13T17:00", "--end", "2017-12-13T19:00"]


def _write_raw_files(folder: Path) -> None:
    points = "".join(f"S,{lon},{lat},{n}\n" for n, (lon, lat) in enumerate(VERTICES))
    roads = make_extract(
        "",
        [
            {"osm_id": 100, "name": "West", "lines": [VERTICES[:3]]},
            {"osm_id": 200, "lines": [VERTICES[2:]]},
        ],
    )
    files = {
        "schedules/city/shapes.txt": f"shape_id,shape_pt_lon,shape_pt_lat,shape_pt_sequence\n{points}",
        "schedules/city/stops.txt": "stop_id,stop_lon,stop_lat\n1,-77.038,38.9001\n",
        "schedules/city/trips.txt": "scheduled_trip_id,shape_id,route_id\n1,S,R\n2,S,R\n",
        **{f"roads/city.{suffix}": roads[suffix] for suffix in ("shp", "shx", "dbf")},
    }
    for row in REPORTS:
        position = entry(
            row["run_id"],
            0,
            row["lon"],
            row["deviation"],
            Lat=row["lat"],
            DateTime=row["datetime"].isoformat(),
        )
        files[f"landing/east/{row['datetime']:%Y%m%dT%H%M%S}.json"] = json.dumps(
            {"BusPositions": [position]}
        )
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )


def test_pipeline_builds_hotspots_from_raw_files_in_empty_warehouse(
    spark, tmp_path, capsys
):
    _write_raw_files(tmp_path)
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    for job_args in (
        ["load-schedule", "--folder", f"{tmp_path}/schedules"],
        ["activate-schedule", "city"],
        ["merge-roads", "--folder", f"{tmp_path}/roads"],
        ["match-shapes"],
        ["ingest", "--folder", f"{tmp_path}/landing", "--duration", "0"],
        ["daily-report", "--day", "2017-12-13", *EVENING],
        ["query", "street_ranking"],
        ["query", "shape_activity", "--day", "2017-12-14"],
        ["paths", "way_hotspots_geojson"],
    ):
        cli.main(["--warehouse", str(warehouse.folder), *job_args])
    assert collect_sorted(warehouse.read("way_hotspots").drop("the_geom")) == [
        (100, 0, 2, 4.5, 2),
        (200, 0, 2, 1.0, 2),
    ]
    assert collect_sorted(warehouse.read("query_street_ranking")) == [("West", 1, 1)]
    assert collect_sorted(warehouse.read("query_shape_activity")) == []
    assert list(Path(capsys.readouterr().out.splitlines()[-1]).glob("part-*"))


@pytest.mark.parametrize("job", cli.JOBS)
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(["--warehouse", "unused", job, "--help"])
    assert exc_info.value.code == 0 and job in capsys.readouterr().out


@pytest.mark.parametrize("name", cli.JOBS)
def test_every_job_signature_accepts_its_cli_options(name):
    job, *parameters = cli.JOBS[name]
    inspect.signature(job).bind("warehouse", *parameters)
