"""Every analysis that has a SQL statement returns the same rows as DuckDB running that statement,
on the regular tables and on the copy with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from rxatlas import jobs
from rxatlas.plans import check_sql, check_sql_names
from tests.compare import assert_same, duck

NAMES = check_sql_names()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, data_dir, folder, name):
    path = data_dir / folder
    result = getattr(jobs, name)(spark, str(path))
    assert_same(result, duck(path), check_sql(name))
