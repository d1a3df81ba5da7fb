"""Named jobs leave exactly the rows of their DuckDB statements."""

from __future__ import annotations

import pytest

from loopcount import job_catalog
from loopcount.plans.job_sql import STATEMENTS

from .conftest import assert_same_rows, data_dir, duck


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_statement(spark, name):
    base = data_dir("sf0.01")
    assert_same_rows(getattr(job_catalog, name)(spark, base), duck(base), STATEMENTS[name])


def test_overwrite_leaves_the_table_empty(spark):
    assert job_catalog.ensure_feature_table_overwrite(spark, data_dir("sf0.001")).count() == 0
