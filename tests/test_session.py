from types import SimpleNamespace

import pytest

from tillwatch.session import cached, materialize, run_concurrently, new_scratch_path


def make_stub_session(master: str, conf: dict) -> SimpleNamespace:
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=str
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_paths_are_unique_and_under_checkpoint_dir():
    session = make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    first_path = new_scratch_path(session, "job")
    second_path = new_scratch_path(session, "job")
    assert first_path.startswith("hdfs:///shared/job-") and first_path != second_path


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_stub_session(master, {}), "job")


def test_local_session_defaults_to_local_scratch_path():
    assert new_scratch_path(make_stub_session("local[2]", {}), "job").startswith(
        "file:"
    )


def test_materialized_dataframe_is_not_recomputed(spark):
    df = materialize(
        spark.range(5).selectExpr("reflect('java.util.UUID', 'randomUUID')")
    )
    assert df.collect() == df.select("*").collect()


def test_only_outermost_cached_block_unpersists(spark):
    df = spark.range(3)
    with cached(df):
        with cached(df):
            pass
        assert df.is_cached
    assert not df.is_cached


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(5).count) == [3, 5]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
