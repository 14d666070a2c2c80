"""Every job with oracle SQL returns what the SQL returns, on two scales.

The tables hold a few distinct rows tied on version and load, where any one
may be kept; the session option that breaks such ties by full row content is
switched on to match the SQL's rule, so results compare exactly.
"""

import pytest

from fareway import jobs
from fareway.operators.versioning import DETERMINISTIC_TIES
from fareway.oracle import oracle_queries

from .compare import assert_same, duckdb_result
from .conftest import data_dir

ORACLES = oracle_queries()
ORDERED = {"check_payment_status"}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_oracle(spark, name, scale):
    source = data_dir(scale)
    spark.conf.set(DETERMINISTIC_TIES, "true")
    try:
        df = getattr(jobs, name)(spark, source)
        assert_same(df, duckdb_result(source, ORACLES[name]), ordered=name in ORDERED and scale != "odd")
    finally:
        spark.conf.unset(DETERMINISTIC_TIES)
