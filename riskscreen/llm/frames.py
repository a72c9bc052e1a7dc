"""DataFrame helpers shared by the corpus operators: document keys, file batching, skew handling and scratch tables."""

import itertools
import string
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskscreen.session import temporary_directory

NUM_SALTS = 4096
MAX_HOT_KEYS = 10_000
LANE_ROWS = 1024
NUM_FILE_BUCKETS = 1 << 16

Materializer = Callable[[DataFrame], DataFrame]


def quoted_col(name: str) -> Column:
    """Return the column with this exact name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def text_or_empty(name: str) -> Column:
    """Return a text column with nulls replaced by the empty string."""
    return F.coalesce(quoted_col(name), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z and leave all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if ``func`` uses it inside an array lambda."""
    return F.transform(F.array(value), func)[0]


def document_key(id_col: str, text_col: str) -> Column:
    """Build the ``key`` struct that identifies a document by its ``id`` and a ``hash`` of its text.

    Unlike the id alone, it distinguishes rows with null or duplicate ids and distributes them across tasks.
    Keys sort by id, nulls first.
    """
    return F.struct(
        quoted_col(id_col).alias("id"), F.xxhash64(quoted_col(text_col)).alias("hash")
    ).alias("key")


def row_struct(rows: DataFrame, *exclude_cols: str) -> Column:
    """Pack the input columns into a ``row`` struct so their names cannot collide with intermediate columns."""
    excluded = {name.lower() for name in exclude_cols}
    return F.struct(
        *(quoted_col(name) for name in rows.columns if name.lower() not in excluded)
    ).alias("row")


def source_file_bucket(rows: DataFrame) -> Column:
    """Return ``file``, each row's source path hashed into one of ``NUM_FILE_BUCKETS`` buckets.

    Filtering on it prunes whole files. Any input other than a plain file scan is treated as a single file,
    since it cannot be re-read in parts.
    """
    query = rows.select("*")._jdf.queryExecution()
    plan = query.optimizedPlan()
    while plan.nodeName() in ("Project", "Filter") and plan.deterministic():
        plan = plan.child()
    is_scan = plan.nodeName() == "LogicalRelation"
    has_metadata = (
        query.analyzed().getMetadataAttributeByNameOpt("_metadata").isDefined()
    )
    path = (
        rows.metadataColumn("_metadata")["file_path"]
        if is_scan and has_metadata
        else F.lit("")
    )
    return F.pmod(F.hash(path), F.lit(NUM_FILE_BUCKETS)).alias("file")


def plan_file_batches(
    rows: DataFrame, max_bytes: int
) -> tuple[list[list[int]], list[int]]:
    """Return batches of ``file`` buckets totalling at most ``max_bytes`` as JSON each, plus the oversized buckets."""
    sizes_df = rows.groupBy("file").agg(
        F.sum(F.octet_length(F.to_json(row_struct(rows))))
    )
    batches, oversized, remaining_bytes = [], [], 0
    for bucket, size in sorted(sizes_df.collect()):
        if size > max_bytes:
            oversized.append(bucket)
        elif size > remaining_bytes:
            batches.append([bucket])
            remaining_bytes = max_bytes - size
        else:
            batches[-1].append(bucket)
            remaining_bytes -= size
    return batches, oversized


def select_documents_by_key(
    docs: DataFrame, keys_df: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Return one full row of ``docs`` for each ``key`` in ``keys_df``, shuffling the texts only once.

    Rows with the same key are deduplicated using the other columns as a tie-breaker.
    """
    tie_break = F.to_json(row_struct(docs, text_col)).alias("tie_break")
    # Matching the key type exactly lets the join reuse the partitioning from the aggregation.
    key = (
        document_key(id_col, text_col).cast(keys_df.schema["key"].dataType).alias("key")
    )
    keyed_df = docs.select(key, row_struct(docs), tie_break)
    deduplicated_df = keyed_df.groupBy("key").agg(
        F.min_by("row", "tie_break").alias("row")
    )
    return deduplicated_df.join(keys_df.select("key").distinct(), "key").select("row.*")


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], salt_by: str, *aggregates: Column
) -> DataFrame:
    """Add each group's ``aggregates`` to its rows, like a window function but without forcing a group into one task.

    Rows are salted by ``salt_by``. The aggregates are combined map-side and then replicated only to the salts
    their group uses, so a small group never gets more copies than it has rows. ``keys`` must not be null.
    """
    salted_df = rows.withColumn(
        "salt", F.pmod(F.xxhash64(salt_by), F.lit(NUM_SALTS)).cast("short")
    )
    groups_df = salted_df.groupBy(*keys).agg(
        *aggregates, F.collect_set("salt").alias("salt")
    )
    return salted_df.join(
        groups_df.withColumn("salt", F.explode("salt")), [*keys, "salt"]
    ).drop("salt")


def with_global_index(
    rows: DataFrame, order_col: str, materialize: Materializer
) -> DataFrame:
    """Add ``place``, a zero-based index ordered by the unique column ``order_col``. Each task sorts only one range."""
    ranged_df = materialize(
        rows.repartitionByRange(order_col).withColumn("range", F.spark_partition_id())
    )
    sizes = dict(ranged_df.groupBy("range").count().collect())
    offsets = itertools.accumulate(
        (sizes.get(range_id, 0) for range_id in range(max(sizes, default=0))), initial=0
    )
    offset = F.get(F.lit(list(offsets)).cast("array<bigint>"), "range")
    local_index = (
        F.row_number().over(Window.partitionBy("range").orderBy(order_col)) - 1
    )
    return ranged_df.withColumn("place", offset + local_index).drop("range")


class HotKeys:
    """Salts a skewed join by splitting each hot key into salt buckets (lanes) of about ``LANE_ROWS`` rows.

    ``counts_df`` holds ``keys`` and their ``count``. Only the hashes of the ``MAX_HOT_KEYS`` most frequent keys are
    collected. Any other key has less than ``1 / MAX_HOT_KEYS`` of the rows and is joined in a single bucket.
    """

    def __init__(self, counts_df: DataFrame, *keys: str):
        salt_count = F.least(
            F.pow(2, F.ceil(F.log2(F.col("count") / LANE_ROWS))), F.lit(NUM_SALTS)
        ).cast("int")
        hot_keys_df = counts_df.filter(F.col("count") > LANE_ROWS).orderBy(
            F.desc("count")
        )
        hashes_by_salt_count = defaultdict(list)
        for key_hash, n_salts in hot_keys_df.select(F.xxhash64(*keys), salt_count).take(
            MAX_HOT_KEYS
        ):
            hashes_by_salt_count[n_salts].append(key_hash)
        self._keys, self._lanes = keys, F.lit(1)
        for n_salts, hashes in hashes_by_salt_count.items():
            self._lanes = F.when(F.xxhash64(*keys).isin(hashes), n_salts).otherwise(
                self._lanes
            )

    def join(
        self, rows: DataFrame, values: DataFrame, salt_by: str, how: str = "inner"
    ) -> DataFrame:
        """Inner or left join on the keys, salting ``rows`` by ``salt_by`` and replicating ``values`` to every salt."""
        salted_df = rows.withColumn("lane", F.pmod(F.hash(salt_by), self._lanes))
        replicated_df = values.withColumn(
            "lane", F.explode(F.sequence(F.lit(0), self._lanes - 1))
        )
        # Avoid a broadcast join: near-duplicates compress so well that file size is a poor estimate of table size.
        return salted_df.join(
            replicated_df.hint("merge"), [*self._keys, "lane"], how
        ).drop("lane")


@contextmanager
def scratch_tables(spark: SparkSession, purpose: str) -> Iterator[Materializer]:
    """Yield a function that truncates lineage by writing a DataFrame to shared storage, which is cleaned up on exit."""
    table_ids = itertools.count()
    with temporary_directory(spark, purpose) as temp_dir:

        def materialize(rows: DataFrame) -> DataFrame:
            path = f"{temp_dir}/{next(table_ids)}"
            rows.write.parquet(path, compression="zstd")
            return spark.read.schema(rows.schema).parquet(path)

        yield materialize
