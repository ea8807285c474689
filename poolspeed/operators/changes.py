"""Apply a change data capture (CDC) feed to the tape.

A changelog entry is either a full pool record or a tombstone, effective from a point in time. The
initial tape supplies the oldest entries, with null ``changed_at`` and ``update_id``. The latest
entry by ``changed_at``, then ``update_id``, takes precedence, so duplicates and out-of-order
arrival do not affect the result.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from poolspeed.functions.columns import utc_day
from poolspeed.operators.ordering import get_latest_records, range_bucket_id
from poolspeed.operators.tape import FIELDS, cast_pool_fields

RECORD_COLUMNS = ("book_id", *FIELDS)
PRECEDENCE_COLUMNS = ("changed_at", "update_id")
CHANGELOG_SCHEMA = """pool_id bigint, changed_at timestamp, update_id bigint, is_deleted boolean,
    book_id bigint, age bigint, original_term bigint, balance double, wac double,
    note_rate double"""


def updates_to_changelog(updates: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert a change feed to changelog entries."""
    return updates.select(
        "pool_id", *PRECEDENCE_COLUMNS, "is_deleted", *RECORD_COLUMNS, *extra_cols
    )


def tape_to_changelog(pools: DataFrame) -> DataFrame:
    """Convert the initial tape to changelog entries, without applying defaults or validation."""
    cdc_metadata = {
        "changed_at": F.lit(None).cast("timestamp"),
        "update_id": F.lit(None).cast("bigint"),
        "is_deleted": F.lit(False),
    }
    return updates_to_changelog(
        pools.withColumns(cast_pool_fields(pools) | cdc_metadata)
    )


def deciding_entries(entries: DataFrame) -> DataFrame:
    """Return each pool's latest entry, keeping tombstones so older updates cannot undo a delete."""
    return get_latest_records(entries, ["pool_id"], *PRECEDENCE_COLUMNS)


def changelog_to_tape(latest_entries: DataFrame) -> DataFrame:
    """Build the tape from the latest entries, including each pool's source ``update_id``."""
    return latest_entries.where(~F.col("is_deleted")).select(
        "pool_id", *RECORD_COLUMNS, "update_id"
    )


def apply_tape_updates(pools: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the tape with all upserts and deletes applied."""
    changelog = tape_to_changelog(pools).unionByName(updates_to_changelog(updates))
    return changelog_to_tape(deciding_entries(changelog))


def build_tape_snapshots(
    pools: DataFrame, updates: DataFrame, run_dates: Sequence[dt.date]
) -> DataFrame:
    """Build a tape snapshot per ``run_date`` from the updates received before that UTC day."""
    entry = F.struct(*PRECEDENCE_COLUMNS, "is_deleted", *RECORD_COLUMNS)

    def latest_entry_as_of(run_date: dt.date) -> Column:
        is_received = F.col("received_at").isNull() | (
            utc_day("received_at") < F.unix_date(F.lit(run_date))
        )
        return F.struct(
            F.lit(run_date).alias("run_date"),
            F.max(F.when(is_received, entry)).alias("entry"),
        )

    return (
        tape_to_changelog(pools)
        .unionByName(
            updates_to_changelog(updates, "received_at"), allowMissingColumns=True
        )
        .groupBy("pool_id")
        .agg(F.array(*map(latest_entry_as_of, run_dates)).alias("runs"))
        .select("pool_id", F.inline("runs"))
        .where(~F.col("entry.is_deleted"))
        .select(
            "run_date",
            "pool_id",
            *(f"entry.{name}" for name in (*RECORD_COLUMNS, "update_id")),
        )
    )


def tape_history(pools: DataFrame, updates: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of every pool.

    Versions are numbered from 1 and valid until the pool's next entry. A pool's updates with the
    same ``changed_at`` are deduplicated to the highest ``update_id``. To handle skew, entries are
    bucketed into time slices, numbered within each slice and then offset by the preceding slices,
    so even a pool with a third of all updates is distributed across many tasks.
    """
    deduped_updates = get_latest_records(
        updates_to_changelog(updates), ["pool_id", "changed_at"], "update_id"
    )
    changelog = (
        tape_to_changelog(pools)
        .unionByName(deduped_updates)
        .withColumn("slice", range_bucket_id(updates, F.unix_micros("changed_at")))
    )
    version_count = F.count_if(~F.col("is_deleted"))
    pool_window = Window.partitionBy("pool_id").orderBy("slice")
    slice_offsets = (
        changelog.groupBy("pool_id", "slice")
        .agg(version_count.alias("versions"), F.min("changed_at").alias("start"))
        .select(
            "pool_id",
            "slice",
            (F.sum("versions").over(pool_window) - F.col("versions")).alias(
                "earlier_versions"
            ),
            F.lead("start").over(pool_window).alias("next_start"),
        )
    )
    slice_window = Window.partitionBy("pool_id", "slice").orderBy("changed_at")
    scd_columns = {
        "version_no": F.col("earlier_versions") + version_count.over(slice_window),
        "valid_from": F.col("changed_at"),
        "valid_to": F.coalesce(F.lead("changed_at").over(slice_window), "next_start"),
    }
    return (
        changelog.join(slice_offsets, ["pool_id", "slice"])
        .withColumns(scd_columns)
        .where(~F.col("is_deleted"))
        .select(
            "pool_id",
            "version_no",
            "update_id",
            "valid_from",
            "valid_to",
            *RECORD_COLUMNS,
        )
    )
