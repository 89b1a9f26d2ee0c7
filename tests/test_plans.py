"""Test physical plan properties and shared storage handling that matter on a cluster."""

import re
from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace

import pytest

from tabwright import session
from tabwright.queries import explanations, profiles, saved_models, steps
from tabwright.sources.documents import exists


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query",
    [
        steps.split_stratified,
        steps.impute_median,
        steps.scale_robust,
        explanations.explain_linear,
    ],
)
def test_fitted_transforms_do_not_shuffle(spark, tiny_dir, query):
    assert "Exchange" not in get_executed_plan(query(spark, tiny_dir))


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (profiles.target_rate_by_group, "time_s:double,is_fraud:int"),
    ],
)
def test_scans_prune_unused_columns(spark, tiny_dir, query, columns):
    assert set(
        re.findall(
            r"ReadSchema: struct<(.*?)>", get_executed_plan(query(spark, tiny_dir))
        )
    ) == {columns}


def test_saved_linear_models_are_evaluated_in_one_scan_without_python_udfs(
    spark, tiny_dir
):
    plan = get_executed_plan(saved_models.classification_metrics(spark, tiny_dir))
    assert (plan.count("FileScan"), plan.count("Python")) == (1, 0)


def test_attributions_are_computed_once(spark, tiny_dir):
    assert (
        get_executed_plan(explanations.feature_importance(spark, tiny_dir)).count(
            "ArrowEvalPython"
        )
        == 1
    )


def test_only_small_scans_are_repartitioned(spark):
    parallelism = spark.sparkContext.defaultParallelism
    assert (
        session.repartition_if_small(
            spark.range(0, 100, 1, 1), "id"
        ).rdd.getNumPartitions()
        == parallelism
    )
    assert "Exchange" not in get_executed_plan(
        session.repartition_if_small(spark.range(0, 100, 1, 2 * parallelism), "id")
    )


def test_broadcast_depends_on_row_count(spark, monkeypatch):
    monkeypatch.setattr(session, "MAX_BROADCAST_ROWS", 10)
    isolated_spark = spark.newSession()
    isolated_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    plans = [
        get_executed_plan(
            isolated_spark.range(99).join(
                session.broadcast_if_small(isolated_spark.range(n_rows)), "id"
            )
        )
        for n_rows in (10, 11)
    ]
    assert ["Broadcast" in plan for plan in plans] == [True, False]


def test_collect_bounded_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="more than 10 ids"):
        session.collect_bounded(spark.range(11), 10, "ids")


def test_cluster_work_dir_uses_configured_checkpoint_dir():
    def make_cluster_session(conf):
        context = SimpleNamespace(
            master="yarn", getCheckpointDir=lambda: conf.get(session.CHECKPOINT_SETTING)
        )
        return SimpleNamespace(conf=conf, sparkContext=context)

    configured_spark = make_cluster_session(
        {session.CHECKPOINT_SETTING: "hdfs:///shared/"}
    )
    assert session.get_work_dir(configured_spark, "x").startswith("hdfs:///shared/")
    with pytest.raises(RuntimeError, match="all executors share"):
        session.get_work_dir(make_cluster_session({}), "x")


def is_stored(df) -> bool:
    return all(exists(df.sparkSession, file) for file in df.inputFiles())


def test_scratch_space_cleans_up_only_its_own_tables(spark):
    def materialize_table(directory=None):
        return session.materialize(spark.range(3), directory)

    existing_df = materialize_table()
    reserved_dir = session.new_scratch_dir(spark, "result")
    with session.scratch_space(spark), ThreadPoolExecutor(1) as pool:
        scoped_dfs = [
            materialize_table(),
            *session.run_concurrently(spark, [materialize_table]),
        ]
        with session.scratch_space(spark):
            nested_df = materialize_table()
        scoped_dfs.append(materialize_table())
        retained_dfs = [
            existing_df,
            materialize_table(reserved_dir),
            materialize_table(session.get_work_dir(spark, "output")),
        ]
        retained_dfs.append(pool.submit(materialize_table).result())
        assert all(map(is_stored, scoped_dfs)) and not is_stored(nested_df)
    assert all(map(is_stored, retained_dfs)) and not any(map(is_stored, scoped_dfs))


def test_scratch_space_is_cleaned_up_after_failure(spark):
    with pytest.raises(KeyError), session.scratch_space(spark):
        df = session.materialize(spark.range(3))
        raise KeyError
    assert not is_stored(df)


def test_only_small_scans_are_coalesced(spark):
    small_df, large_df = (
        session.coalesce_scan(spark.range(0, n_rows, 1, 5000), at_most=4)
        for n_rows in (10**6, 10**12)
    )
    assert (small_df.rdd.getNumPartitions(), large_df.rdd.getNumPartitions()) == (
        4,
        5000,
    )
