from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql import functions as F

from riskscreen.llm.frames import (
    HotKeys,
    document_key,
    select_documents_by_key,
    scratch_tables,
    source_file_bucket,
    with_group_aggregates,
    with_global_index,
)
from riskscreen.session import materialize, persisted
from tests.llm.support import collect_multiset, create_df, get_physical_plan


def test_select_documents_by_key_shuffles_each_side_once(spark):
    rows = [(1, "a", "y"), (1, "a", "x"), (2, "b", "z")]
    docs_df = materialize(create_df(spark, rows, "n int, body string, tag string"), "t")
    keys_df = materialize(
        docs_df.filter("n = 1").select(document_key("n", "body")), "t"
    ).hint("merge")
    selected_df = select_documents_by_key(docs_df, keys_df, "n", "body")
    assert get_physical_plan(selected_df).count("Exchange") == 2
    assert selected_df.collect() == [(1, "a", "x")]


def test_source_file_bucket_filter_prunes_other_files(spark):
    df = (
        materialize(spark.range(40, numPartitions=4), "t")
        .filter("id > 0")
        .selectExpr("-id AS value")
    )
    bucketed_df = df.select("value", source_file_bucket(df))
    paths = (
        bucketed_df.select("file", F.input_file_name().alias("path"))
        .distinct()
        .collect()
    )
    filtered_df = bucketed_df.filter(F.col("file") == paths[0].file)
    for pruned_file in (row for row in paths if row.file != paths[0].file):
        Path(urlparse(pruned_file.path).path).write_bytes(b"")
    assert len(filtered_df.collect()) >= 9


def test_source_file_bucket_is_constant_without_direct_file_scan(spark):
    def count_buckets(df):
        return df.select(source_file_bucket(df)).distinct().count()

    scan_df = materialize(spark.range(40, numPartitions=4), "t")
    view_df = spark.sql("SELECT * FROM {stored}", stored=scan_df)
    non_scan_dfs = (
        spark.range(40),
        view_df,
        scan_df.distinct(),
        scan_df.union(scan_df),
        scan_df.limit(30),
    )
    assert count_buckets(scan_df) > 1 and {
        count_buckets(df) for df in non_scan_dfs
    } == {1}
    with persisted(scan_df):
        assert count_buckets(scan_df) == 1


def test_group_aggregates_distribute_skewed_group_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = session.range(9000).withColumn(
        "group", F.greatest(F.col("id") - 8000, F.lit(0))
    )
    result_df = with_group_aggregates(
        skewed_df, ["group"], "id", F.count("*").alias("n")
    )
    partition_counts = (
        result_df.withColumn("task", F.spark_partition_id())
        .groupBy("task", "n")
        .count()
        .collect()
    )
    assert {row.n for row in partition_counts} == {1, 8001} and max(
        row["count"] for row in partition_counts
    ) < 1500


def test_hot_key_join_matches_plain_join_and_limits_partition_skew(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = session.range(101_000).selectExpr(
        "id", "if(id > 0, greatest(id - 100000, 0), NULL) AS group"
    )
    lookup_df = session.range(500).selectExpr("id AS group", "-id AS value")
    hot_keys = HotKeys(skewed_df.groupBy("group").count(), "group")
    for how in ("inner", "left"):
        assert collect_multiset(
            hot_keys.join(skewed_df, lookup_df, "id", how)
        ) == collect_multiset(skewed_df.join(lookup_df, "group", how))
    partition_counts_df = (
        hot_keys.join(skewed_df, lookup_df, "id")
        .withColumn("task", F.spark_partition_id())
        .groupBy("task")
        .count()
    )
    assert max(row["count"] for row in partition_counts_df.collect()) < 25_000


def test_global_index_is_contiguous_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    with scratch_tables(session, "test") as store:
        indexed_df = with_global_index(
            session.range(5000).selectExpr("id * 7 % 5000 AS value"), "value", store
        )
        assert "SinglePartition" not in get_physical_plan(indexed_df)
        assert sorted(indexed_df.collect()) == [(value, value) for value in range(5000)]


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_exit(spark):
    with scratch_tables(spark, "test") as store:
        path = Path(urlparse(store(spark.range(1).coalesce(1)).inputFiles()[0]).path)
        assert path.exists() and path.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not path.exists()
