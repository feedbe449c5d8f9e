"""Jobs over stored results against their SQL statements run in DuckDB."""

from __future__ import annotations

import pytest

from testpaths import scale_dir
from rowcompare import assert_same_rows, duck
from gridtally.plans import dashboard, incremental, stored, stored_sql, summary_tables

SCALES = ("sf0.001", "sf0.01", "odd")


def job(name):
    for module in (stored, summary_tables, dashboard, incremental):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(stored_sql.QUERIES))
def test_matches_sql_statement(spark, name, scale):
    data_dir = scale_dir(scale)
    df = job(name)(spark, data_dir)
    assert_same_rows(df, duck(data_dir), stored_sql.QUERIES[name])
