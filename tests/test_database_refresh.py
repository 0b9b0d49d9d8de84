"""The refresh from a source database; a folder of tables stands in for the database."""

from __future__ import annotations

import pytest

from larder.plans import star
from larder.sources.tables import Database, read_source
from larder.sources.warehouse import FolderWarehouse
from tests.oracle import assert_same_rows


def test_refresh_reports_every_stage(spark, odd_dir, scratch):
    calls = read_source(spark, odd_dir, "oos_payloads")
    warehouse = FolderWarehouse(f"{scratch}/warehouse")
    done = star.refresh_from_database_job(spark, odd_dir, calls, f"{scratch}/lake", "2024-01-01", warehouse)
    assert_same_rows(done, star.REFRESH_FROM_DATABASE_SQL, odd_dir)


def test_table_names_are_checked_before_anything_is_read_or_written(spark, odd_dir, scratch):
    calls = read_source(spark, odd_dir, "oos_payloads")
    with pytest.raises(ValueError, match="identifier"):
        star.refresh_from_database_job(
            spark, Database("jdbc:none:"), calls, f"{scratch}/lake", "2024-01-01", None, ["shoppers; DROP TABLE x"]
        )
