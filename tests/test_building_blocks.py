import shutil
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from riskscreen.errors import TooManyRowsError
from riskscreen.operators.relational import (
    SkewSafeLookup,
    collect_small,
    create_local_df,
)
from riskscreen.session import get_checkpoint_root, materialize, run_concurrently
from riskscreen.sources.commits import CommitLog, KeyedTable
from tests.support import values


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_matches_plain_join_below_and_above_broadcast_limit(spark, how):
    skewed_df = spark.range(300).withColumn(
        "key", F.greatest(F.col("id") - 200, F.lit(0))
    )
    lookup_df = spark.range(50).select(
        F.col("id").alias("key"), F.col("id").cast("string").alias("name")
    )
    expected = values(skewed_df.join(lookup_df, "key", how))
    assert (
        values(SkewSafeLookup(lookup_df).join_to(skewed_df, ["key"], how)) == expected
    )
    assert (
        values(SkewSafeLookup(lookup_df, max_rows=10).join_to(skewed_df, ["key"], how))
        == expected
    )


def test_collect_small_raises_instead_of_truncating(spark):
    assert len(collect_small(spark.range(5), max_rows=5)) == 5
    with pytest.raises(TooManyRowsError):
        collect_small(spark.range(6), max_rows=5)


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    (path,) = materialize(spark.range(3).coalesce(1), "numbers").inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in path


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))


def test_concurrent_actions_preserve_result_order_and_propagate_errors(spark):
    assert run_concurrently(spark, [spark.range(n).count for n in (3, 1, 2)]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(1).count, lambda: 1 / 0])


def test_commit_log_ignores_incomplete_and_duplicate_appends(spark, tmp_path):
    log = CommitLog(spark, str(tmp_path), "id bigint")
    assert log.read().isEmpty()
    log.append("a/b: 50% *", spark.range(2))
    log.append("stopped", spark.range(10, 12))
    next(tmp_path.glob("name=stopped/*/_SUCCESS")).unlink()
    log.append("a/b: 50% *", spark.range(5))
    assert values(log.read()) == [(0,), (1,)]
    log.append("stopped", spark.range(7, 8))
    assert values(log.read("stopped")) == [(7,)]


def test_compaction_preserves_state_and_reduces_commits_read(spark, tmp_path):
    schema = "key int, turn int"
    store = KeyedTable(
        spark, str(tmp_path), schema, ["key"], ["turn"], min_commits_to_fold=3
    )
    for commit_id, (key, version) in enumerate([(1, 5), (2, 1), (2, 2), (1, 4)]):
        store.upsert(
            str(commit_id),
            create_local_df(spark, [{"key": key, "turn": version}], schema),
        )
    assert values(store.read()) == [(1, 5), (2, 2)]
    assert len({path.rpartition("/")[0] for path in store.read().inputFiles()}) == 2

    shutil.rmtree(tmp_path / "generation=0")
    store.upsert(
        "after expiry", create_local_df(spark, [{"key": 2, "turn": 9}], schema)
    )
    assert values(store.read()) == [(1, 5), (2, 9)]


def test_upsert_lists_only_commits_since_last_snapshot(spark, tmp_path, monkeypatch):
    commit_counts = []
    original_commits = CommitLog.commits

    def spy_on_commits(log, *names):
        commit_counts.append(len(commits := original_commits(log, *names)))
        return commits

    monkeypatch.setattr(CommitLog, "commits", spy_on_commits)
    store = KeyedTable(
        spark,
        str(tmp_path),
        "key int, turn int",
        ["key"],
        ["turn"],
        min_commits_to_fold=3,
    )
    for version in range(12):
        store.upsert(
            str(version),
            create_local_df(spark, [{"key": 1, "turn": version}], "key int, turn int"),
        )
    assert max(commit_counts) == 3 and values(store.read()) == [(1, 11)]
