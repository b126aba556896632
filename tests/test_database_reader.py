"""The database reader's options; no database is needed to refuse a partitioned read without its bounds."""

from __future__ import annotations

import pytest

from rxatlas.sources.jdbc import read_query

BOUNDS = {"lower_bound": 0, "upper_bound": 100, "num_partitions": 4}


@pytest.mark.parametrize("missing", BOUNDS)
def test_partitioned_read_needs_its_bounds(spark, missing):
    given = {k: v for k, v in BOUNDS.items() if k != missing}
    with pytest.raises(ValueError, match="lower_bound, upper_bound and num_partitions"):
        read_query(spark, "jdbc:none", "SELECT 1 AS id", partition_column="id", **given)
