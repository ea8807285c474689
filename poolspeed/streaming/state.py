"""Track the latest row per key in Spark's state store, so that batches never rescan history."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from poolspeed.functions.columns import floor_div

StateChangeFn = Callable[[np.ndarray, np.ndarray], pd.DataFrame]

_NUMPY_TYPES = {"bigint": np.int64, "double": np.float64, "boolean": np.bool_}
_POOLS_PER_GROUP = 64
# A group's output gets one padding row per kilobyte it occupies in the worker, within these bounds.
_LEAST_PADDING, _MOST_PADDING = 8, 1024


def pool_state_group() -> Column:
    """Return a key that buckets pools into bounded state groups to amortize Python call overhead."""
    return floor_div(F.col("pool_id"), _POOLS_PER_GROUP)


def track_latest(
    stream_df: DataFrame,
    group_key: Column,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    on_change: StateChangeFn,
    schema: str,
) -> DataFrame:
    """Emit the rows of ``on_change(before, after)`` for each state group that a batch changes.

    Rows are grouped by ``group_key``. A group's state holds the latest row by ``order_cols`` for
    each value of ``key_cols``, which must have low cardinality within the group. ``before`` and
    ``after`` are that state as NumPy structured arrays sorted by key, so the stream's columns must
    be non-null bigint, double or boolean. Rows are deduplicated before the shuffle, so that a hot
    key's revisions do not overload one task. Output columns must be numeric or boolean.

    A Python worker buffers the state of every group it has processed until their output fills an
    Arrow batch. Small outputs would let that state accumulate, so each is padded in proportion to
    its state size, and the padding is dropped as soon as it reaches the JVM.
    """
    keyed_df = stream_df.withColumn("state_group", group_key)
    dedup_cols = ["state_group", *key_cols]
    record_dtype = np.dtype(
        [(name, _NUMPY_TYPES[spark_type]) for name, spark_type in keyed_df.dtypes]
    )
    padded_schema = StructType.fromDDL(f"{schema}, is_report boolean")
    fields = [
        (field.name, field.type.to_pandas_dtype())
        for field in to_arrow_schema(padded_schema)
    ]
    padding = pd.DataFrame(np.zeros(_MOST_PADDING, fields))

    def to_records(batch: pa.RecordBatch | pd.DataFrame) -> np.ndarray:
        return np.asarray(
            np.rec.fromarrays(
                [batch[name] for name in record_dtype.names], record_dtype
            )
        )

    def keep_latest(rows: np.ndarray) -> np.ndarray:
        rows = rows[
            np.lexsort([rows[name] for name in reversed([*dedup_cols, *order_cols])])
        ]
        is_last = np.ones(len(rows), bool)
        is_last[:-1] = np.any(
            [rows[key][1:] != rows[key][:-1] for key in dedup_cols], axis=0
        )
        return rows[is_last]

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = keep_latest(to_records(batch))
            yield pa.record_batch(
                {name: rows[name].copy() for name in record_dtype.names}
            )

    def update_state(
        _, batches: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        after = before = np.frombuffer(
            state.get[0] if state.exists else b"", record_dtype
        )
        for batch in batches:
            after = keep_latest(np.concatenate([to_records(batch), after]))
        if after.tobytes() != before.tobytes():
            state.update((after.tobytes(),))
            yield on_change(before, after).assign(is_report=True)
        yield padding.iloc[: _LEAST_PADDING + after.nbytes // 1024]

    grouped = keyed_df.mapInArrow(deduplicate_batches, keyed_df.schema).groupBy(
        "state_group"
    )
    padded_df = grouped.applyInPandasWithState(
        update_state,
        padded_schema,
        "rows binary",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    return padded_df.where("is_report").drop("is_report")
