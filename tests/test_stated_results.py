"""Tests that queries expressible in plain SQL match their reference SQL results."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from rotorwatch.plans import sql
from rotorwatch.plans.catalog import QUERIES
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_same_rows,
    settings,
    run_reference_query,
)

SETTINGS_BY_DATASET = {"sample": {}, "awkward": LARGE_DATA_SETTINGS, "empty": {}}


@pytest.fixture(scope="module", params=SETTINGS_BY_DATASET)
def comparisons(spark, request):
    """Return a comparison future per query, run concurrently as one query leaves cores idle."""
    data_dir = request.getfixturevalue(f"{request.param}_dir")

    def assert_matches_reference(name):
        assert_same_rows(
            QUERIES[name](spark, data_dir), run_reference_query(data_dir, name)
        )

    with settings(spark, SETTINGS_BY_DATASET[request.param]), ThreadPoolExecutor(
        4
    ) as pool:
        return {
            name: pool.submit(assert_matches_reference, name) for name in sql.names()
        }


@pytest.mark.parametrize(
    "name", ["turbine_operating_kpis", "turbine_health_kpis", "label_distribution"]
)
def test_report_row_order_matches_reference(spark, awkward_dir, name):
    actual = QUERIES[name](spark, awkward_dir).toArrow()
    expected = run_reference_query(awkward_dir, name)
    assert actual.to_pylist() == expected.to_pylist()
