"""Every query that has a DuckDB statement returns exactly its rows."""

from __future__ import annotations

import pytest

from loopcount import catalog
from loopcount.operators.reference_sql import available, statement

from .conftest import assert_same_rows, duck

MUST_REJECT_REPEATED_SITES = {"locate_site_features"}
CHECKED = [n for n in available() if hasattr(catalog, n)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CHECKED)
def test_query_matches_statement(spark, name, scale):
    from .conftest import data_dir

    base = data_dir(scale)
    con = duck(base)
    if name in MUST_REJECT_REPEATED_SITES:
        repeated = con.execute("SELECT count(*) FROM (SELECT site_no FROM site_points GROUP BY 1 HAVING count(*) > 1)").fetchone()[0]
        if repeated:
            with pytest.raises(ValueError, match="more than once"):
                getattr(catalog, name)(spark, base).collect()
            return
    df = getattr(catalog, name)(spark, base)
    assert_same_rows(df, con, statement(name))
