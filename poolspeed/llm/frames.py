"""DataFrame utilities shared by operators: materializing intermediates and numbering rows."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from poolspeed.operators.partitioning import task_count
from poolspeed.session import default_setting
from poolspeed.sources.shared_folder import new_output_path

# Narrow tables (a few short columns) are broadcast up to this many rows, and otherwise shuffled.
_BROADCAST_ROWS = 250_000
# Hot key row threshold, and the most hot keys to salt. Any other key has under 1/4096 of all rows.
_ROWS_PER_KEY, _CROWDED_KEYS = 256, 4096
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_REQUIRE_ALL_CLUSTER_KEYS_CONF = "spark.sql.requireAllClusterKeysForCoPartition"
# In-memory expansion factor of compressed text, and Spark's maximum bucket count per table.
_UNPACKED_GROWTH, _MOST_BUCKETS = 8, 100_000


def materialize(
    rows: DataFrame, name: str, compression: str | None = None
) -> DataFrame:
    """Write ``rows`` to a Parquet table in the shared folder and read it back.

    The table survives executor loss. Unlike a checkpoint, it is compressed, supports column
    pruning and gives the planner size statistics.
    """
    spark = rows.sparkSession
    location = new_output_path(spark, name)
    rows.write.parquet(location, compression=compression)
    return spark.read.schema(rows.schema).parquet(location)


def materialize_compact(rows: DataFrame, name: str) -> DataFrame:
    """Like ``materialize``, for large intermediates: uses zstd and frees shuffle files eagerly."""
    with default_setting(rows.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        return materialize(rows, name, "zstd")


@contextmanager
def stored_in_place(rows: DataFrame, name: str) -> Iterator[DataFrame]:
    """Materialize ``rows`` as a table bucketed by a new ``place`` column, the writer's partition id.

    Within the context, a join or aggregation whose keys include ``place`` does not shuffle these
    rows. The table is registered in the session catalog until the context exits.
    """
    spark = rows.sparkSession
    table = f"poolspeed_{uuid.uuid4().hex}"
    num_buckets = min(task_count(rows, _UNPACKED_GROWTH), _MOST_BUCKETS)
    writer = rows.withColumn("place", F.spark_partition_id()).write.bucketBy(
        num_buckets, "place"
    )
    writer.saveAsTable(
        table, "parquet", path=new_output_path(spark, name), compression="zstd"
    )
    try:
        with default_setting(spark, _REQUIRE_ALL_CLUSTER_KEYS_CONF, "false"):
            yield spark.table(table)
    finally:
        spark.sql(f"DROP TABLE {table}")


def broadcast_if_small(narrow_df: DataFrame) -> DataFrame:
    """Broadcast a materialized table if it has few rows. Otherwise Spark handles the join skew."""
    return F.broadcast(narrow_df) if narrow_df.count() <= _BROADCAST_ROWS else narrow_df


def bound(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return F.transform(F.array(value), func)[0]


def prefix_sums(values: Column) -> Column:
    """Return the inclusive prefix sums of an array column.

    Appending to an array copies it, so a plain fold would take quadratic time. Instead, each pass
    doubles the number of elements that each partial sum covers (a Hillis-Steele scan).
    """

    def scan_step(partial_sums: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            partial_sums,
            lambda x, i: x + F.coalesce(F.get(partial_sums, i - stride), F.lit(0)),
        )

    def scan(items: Column) -> Column:
        bit_length = F.length(F.bin(F.size(items)))
        return F.aggregate(F.sequence(F.lit(0), bit_length - 1), items, scan_step)

    return bound(values, scan)


def unwrap_row(rows: DataFrame, *result_cols: str) -> DataFrame:
    """Flatten the ``row`` struct and append ``result_cols``, dropping fields of the same name.

    Operators wrap their input in this struct to avoid name collisions with temporary columns.
    """
    result_names = {name.lower() for name in result_cols}
    fields = (
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in result_names
    )
    return rows.select(
        *(F.col("row")[name].alias(name) for name in fields), *result_cols
    )


def row_hash(rows: DataFrame, seed: int) -> Column:
    """Hash all columns of a row, regardless of their names and types."""

    def to_hashable(name: str, dtype: str) -> Column:
        column = F.col("`" + name.replace("`", "``") + "`")
        return (
            column.cast("string") if "map<" in dtype or "variant" in dtype else column
        )

    return F.xxhash64(
        F.lit(seed), *(to_hashable(name, dtype) for name, dtype in rows.dtypes)
    )


def salted_hash(rows: DataFrame, key: str, seed: int) -> Column:
    """Hash ``key``, or the whole row for hot keys (including null, if it is frequent).

    This distributes rows evenly and deterministically across retries; only exact duplicates must
    stay together. Hot key detection reads only ``key``, as does the hash if there are no hot keys.
    """
    key_hash = F.xxhash64(F.lit(seed), key)
    counts = (
        rows.groupBy(key_hash.alias("hashed"))
        .count()
        .where(F.col("count") > _ROWS_PER_KEY)
    )
    hot_keys = [
        row.hashed
        for row in counts.orderBy(F.desc("count"), "hashed").take(_CROWDED_KEYS)
    ]
    return F.when(key_hash.isin(hot_keys), F.xxhash64(row_hash(rows, seed))).otherwise(
        key_hash
    )


def number_by_slices(
    rows: DataFrame,
    group: str,
    order: str,
    name: str,
    counted: DataFrame | None = None,
    size: Column | int = 1,
) -> DataFrame:
    """Number each ``group``'s rows from 0, ordered by the ``slice`` column and then by ``order``.

    Each slice is sorted independently and offset by the sizes of the preceding slices, so no task
    processes a whole group. ``counted`` may be a cheaper table with the same groups and slices.
    Neither column may be null. Each row spans ``size`` numbers and is assigned the first of them.
    """
    size = F.lit(size)
    slices = (rows if counted is None else counted).groupBy(group, "slice")
    slice_sizes = slices.agg(F.sum(size).alias("count"))
    slice_offset = F.sum("count").over(
        Window.partitionBy(group).orderBy("slice")
    ) - F.col("count")
    slice_window = Window.partitionBy(group, "slice").orderBy(order)
    local_offset = (
        F.sum(size).over(slice_window.rowsBetween(Window.unboundedPreceding, 0)) - size
    )
    return (
        rows.withColumn(name, local_offset)
        .join(
            slice_sizes.select(group, "slice", slice_offset.alias("ahead")),
            [group, "slice"],
        )
        .withColumn(name, F.col("ahead") + F.col(name))
        .drop("slice", "ahead")
    )


def add_row_position(rows: DataFrame) -> DataFrame:
    """Add each row's zero-based ``position`` in the write order of its Parquet table.

    Spark reads the largest files first, so a sorted table loses its order unless it is numbered.
    Only one row count per file goes through a single task. Rows not read from a Parquet table have
    no write order and get null. An existing ``position`` column is replaced.
    """
    try:
        metadata = rows.metadataColumn("_metadata")
        file_path = metadata["file_path"].alias("file")
        row_index = metadata["row_index"].alias("index")
        indexed_rows = rows.select(F.struct("*").alias("row"), file_path, row_index)
    except AnalysisException:
        return rows.withColumn("position", F.lit(None).cast("bigint"))
    row_counts = indexed_rows.groupBy("file").agg((F.max("index") + 1).alias("length"))
    # Part numbers can exceed five digits, so sort by file name length first.
    offset = F.sum("length").over(Window.orderBy(F.length("file"), "file")) - F.col(
        "length"
    )
    file_offsets = materialize(
        row_counts.select("file", offset.alias("start")), "file-starts"
    )
    joined = indexed_rows.join(broadcast_if_small(file_offsets), "file")
    return unwrap_row(
        joined.withColumn("position", F.col("start") + F.col("index")), "position"
    )
