"""Tests that every query handles empty input tables."""

from concurrent.futures import ThreadPoolExecutor

from roadlag.queries.catalogue import QUERIES
from tests.builders import write_tables


def test_queries_return_no_rows_for_empty_input(spark, tmp_path):
    data_dir = write_tables(tmp_path)
    with ThreadPoolExecutor(max_workers=6) as pool:
        results = dict(
            zip(
                QUERIES,
                pool.map(
                    lambda query: query(spark, data_dir).collect(), QUERIES.values()
                ),
            )
        )
    assert results == {name: [] for name in QUERIES}
