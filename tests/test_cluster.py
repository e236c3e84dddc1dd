"""Test materialization to the shared checkpoint directory and parallelism across cluster cores."""

from types import SimpleNamespace

import pytest

from rotorwatch.cluster import (
    CHECKPOINT_DIR_KEY,
    run_in_parallel,
    materialize,
    get_checkpoint_dir,
    repartition_for_parallelism,
)
from rotorwatch.session import object_store_settings
from tests.support import get_physical_plan


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(spark.conf.get(CHECKPOINT_DIR_KEY) in file for file in files)


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_run_in_parallel_preserves_order_and_propagates_errors(spark):
    assert run_in_parallel(spark, spark.range(3).count, spark.range(1).count) == (3, 1)
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(spark, spark.range(3).count, lambda: 1 / 0)


def test_caller_settings_override_defaults(spark):
    assert spark.conf.get("spark.sql.session.timeZone") != "UTC"
    assert "RocksDB" in spark.conf.get("spark.sql.streaming.stateStore.providerClass")


def test_object_store_uses_tls_unless_endpoint_is_http():
    tls_key = "spark.hadoop.fs.s3a.connection.ssl.enabled"
    assert object_store_settings("https://store.example")[tls_key] == "true"
    assert object_store_settings("http://store.example")[tls_key] == "false"


@pytest.mark.parametrize(
    "rows, is_shuffled", [(10, False), (10**5, True), (10**12, False)]
)
def test_repartitions_only_medium_sized_inputs(spark, rows, is_shuffled):
    assert (
        "Exchange"
        in get_physical_plan(
            repartition_for_parallelism(spark.range(rows, numPartitions=1))
        )
    ) == is_shuffled
