"""County rates for all states agree, state by state, with the single-state rates."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rxatlas.plans.prescribing import RATE_COLUMNS, county_opioid_rate, county_opioid_rate_all_states
from rxatlas.tables import Tables
from tests.compare import rows_of


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_each_state_equals_its_own_rates(spark, data_dir, folder):
    t = Tables(spark, str(data_dir / folder))
    everything = county_opioid_rate_all_states(t).cache()
    states = [r.state for r in everything.select("state").distinct().collect()]
    assert len(states) > 1
    for state in states:
        got = everything.where(F.col("state") == state).select(*RATE_COLUMNS)
        want = county_opioid_rate(t, state)
        assert rows_of(got.toPandas()) == rows_of(want.toPandas()), state
    everything.unpersist()
