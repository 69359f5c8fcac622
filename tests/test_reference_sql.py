"""Every job with reference SQL returns exactly the rows DuckDB computes from the same tables."""

import pytest

from tests.conftest import tables_dir
from tests.rows import diff, duck_rows, spark_rows
from tidemark.plans import archive_reports, positions, record_checks, streams
from tidemark.plans.sql import reference_sql

TABLES = ["topic_records", "archive_rows", "partition_offsets", "seek_positions", "offset_listings", "archive_commits"]
JOBS = {
    f.__name__: f
    for module in (archive_reports, positions, record_checks, streams)
    for f in vars(module).values()
    if callable(f) and getattr(f, "__module__", "") == module.__name__ and not f.__name__.startswith("_")
}
SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "odd"])
def test_matches_reference_sql(spark, name, sf):
    folder = tables_dir(sf)
    got = spark_rows(JOBS[name](spark, folder))
    want = duck_rows(SQL[name], folder, TABLES)
    assert got == want, diff(got, want)


def test_every_reference_has_a_job():
    assert set(SQL) <= set(JOBS)
