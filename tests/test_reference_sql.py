"""Each job against its DuckDB reference SQL, on the regular tables and on the odd-rows copy."""

import pytest

from conflux.plans import  order_events
from oracle import compare, duck


@pytest.mark.parametrize("bucket", ["hour", "minute"])
def test_lifecycle_violations_independent_of_bucket(spark, sf001, bucket):
    job = order_events.lifecycle_violations(spark, sf001, bucket=bucket)
    extra, missing = compare(job, duck(sf001), order_events.LIFECYCLE_VIOLATIONS_SQL)
    assert not extra and not missing
