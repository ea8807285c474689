"""Mix sources to target weights with Pfair scheduling (Baruah, Cohen, Plaxton and Varvel, 1996).

Each source is split into blocks. Block k of a source with weight w is released at slot floor(k / w)
with deadline ceil((k + 1) / w), and each slot goes to the released block with the earliest deadline.
In every prefix of the mixture, each source is then less than one block from its target share.

Weights are never rounded. Tasks compute the schedule in windows with a bounded number of blocks,
and each document is mapped to a block by its offset within its source.
"""

import math
from collections.abc import Callable, Iterator, Mapping
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from poolspeed.functions.columns import as_column, floor_div
from poolspeed.llm.frames import (
    broadcast_if_small,
    number_by_slices,
    row_hash,
    salted_hash,
    materialize,
    unwrap_row,
)
from poolspeed.llm.kernels.pfair import PfairSchedule, ScheduledBlock, find_level_minima
from poolspeed.sources.tables import create_local_df

Weights = Mapping[str | None, float]

MAX_SOURCES = 1 << 16
_BLOCKS_PER_WINDOW = 1 << 16
_ROWS_PER_SLICE = 256
_MAX_SLICES = 1 << 16
_SCHEDULE_SCHEMA = "source_no bigint, turn bigint, release bigint, deadline bigint, slot bigint, selected boolean"


def tempered_weights(sizes: Mapping[str | None, int]) -> Weights:
    """Weight sources by size, dampening those above the mean to ``sqrt(size * mean)``.

    This keeps any one source from dominating and lets the smaller ones be used in full.
    """
    mean = sum(sizes.values()) / max(len(sizes), 1)
    return {source: min(size, math.sqrt(size * mean)) for source, size in sizes.items()}


def schedule_sources(
    documents: DataFrame,
    weights: Weights | Callable[[Mapping[str | None, int]], Weights] = tempered_weights,
    block_size: int = 8,
    seed: int = 0,
    size: Column | str | None = None,
) -> DataFrame:
    """Assign each document a position in a weighted mixture over the ``source`` column.

    ``weights`` maps sources to weights of any scale, or is a function that builds that mapping from
    per-source block counts. Documents are shuffled by ``seed`` within their source and split into
    blocks of ``block_size``. The added columns are ``target_weight``, ``block``, the block's
    ``release``, ``deadline`` and ``slot``, the document's ``position``, and ``selected``. Documents
    are never repeated: once a source is exhausted, the mixture ends at the first slot that cannot
    be filled while keeping every source less than one block from its target share. Documents
    positioned after that are not ``selected``.

    Blocks, positions and weights are measured in documents or, if given, in units of ``size``, such
    as a token count column. In that case a document belongs to the block in which it starts and may
    span its source's subsequent blocks, so a mixture of whole documents can overshoot by the
    remainder of one document per source. A size that is null or below 1 is treated as 1.

    Weights stay exact for a mixture of any length, and the cost scales with the number of blocks.
    A position that overflows ``bigint``, which requires a near-zero weight, is null. More than
    ``MAX_SOURCES`` sources raise ``ValueError``.

    Null is treated as a separate source, under the key ``None``. Documents from a source with no
    weight have null positions and are not selected; weights for sources with no documents are
    ignored. Duplicate rows and rows with a null ``doc_id`` each get a position regardless of their
    text, and large sources and heavily duplicated ids are split across tasks. Other columns pass
    through, but any that share a name with an output column are overwritten.
    """
    positioned_df = _assign_positions(documents, weights, block_size, seed, size)
    return unwrap_row(positioned_df, *positioned_df.drop("row").columns)


def mix_sources(
    documents: DataFrame,
    weights: Weights | Callable[[Mapping[str | None, int]], Weights] = tempered_weights,
    block_size: int = 8,
    seed: int = 0,
    size: Column | str | None = None,
) -> DataFrame:
    """Return the rows selected by :func:`schedule_sources`, unmodified and in mixture order."""
    positioned_df = _assign_positions(documents, weights, block_size, seed, size)
    return positioned_df.where("selected").orderBy("position").select("row.*")


def schedule_pfair_period(quotas: list[int]) -> Iterator[ScheduledBlock]:
    """Schedule one period by earliest deadline first, giving source ``i`` ``quotas[i]`` slots."""
    return PfairSchedule(quotas, quotas).turns(0, sum(quotas), [])


def _assign_positions(
    documents: DataFrame, weights, block_size: int, seed: int, size: Column | str | None
) -> DataFrame:
    if block_size < 1:
        raise ValueError("block_size must be at least 1")
    units = (
        F.lit(1)
        if size is None
        else F.greatest(as_column(size).try_cast("bigint"), F.lit(1))
    )
    spark = documents.sparkSession
    rows_df = documents.select(
        F.struct("*").alias("row"),
        F.col("source").cast("string"),
        salted_hash(documents, "doc_id", seed).alias("lot"),
        units.alias("units"),
        row_hash(documents, seed).alias("luck"),
    )
    totals_df = rows_df.groupBy("source").agg(F.count("*"), F.sum("units"))
    totals = totals_df.orderBy("source").take(MAX_SOURCES + 1)
    if len(totals) > MAX_SOURCES:
        raise ValueError(
            f"more than {MAX_SOURCES} sources cannot be mixed; group them first"
        )
    block_counts = {source: -(-total // block_size) for source, _, total in totals}
    weights = weights(block_counts) if callable(weights) else weights
    quotas = _weights_to_quotas([weights.get(source, 0) for source in block_counts])
    schedule = PfairSchedule(quotas, list(block_counts.values()))

    source_rows = [
        (
            source,
            i,
            quotas[i] / schedule.period,
            min(-(-count // _ROWS_PER_SLICE), _MAX_SLICES),
        )
        for i, (source, count, _) in enumerate(totals)
    ]
    sources_df = create_local_df(
        spark, source_rows, "name string, source_no bigint, weight double, slices int"
    )
    sliced_df = rows_df.join(
        F.broadcast(sources_df), F.col("source").eqNullSafe(F.col("name"))
    )
    sliced_df = sliced_df.withColumn("slice", F.pmod("lot", "slices"))
    ranked_df = number_by_slices(
        sliced_df, "source_no", "luck", "offset", size=F.col("units")
    )

    scheduled_df = ranked_df.withColumn(
        "turn", floor_div(F.col("offset"), block_size)
    ).join(
        broadcast_if_small(_build_schedule_df(spark, schedule)),
        ["source_no", "turn"],
        "left",
    )
    block_start = F.try_multiply("slot", F.lit(block_size))
    return scheduled_df.select(
        "row",
        F.col("weight").alias("target_weight"),
        F.when(F.col("selected").isNotNull(), F.col("turn")).alias("block"),
        *("release", "deadline", "slot"),
        F.try_add(block_start, F.col("offset") % block_size).alias("position"),
        F.coalesce("selected", F.lit(False)).alias("selected"),
    )


def _weights_to_quotas(weights: list[float]) -> list[int]:
    """Convert weights to arbitrary-precision integers with exactly the same ratios."""
    if not all(0 <= weight < math.inf for weight in weights):
        raise ValueError("weights must be finite and not negative")
    exact_weights = [Fraction(str(weight)) for weight in weights]
    scale = math.lcm(*(weight.denominator for weight in exact_weights))
    return [int(weight * scale) for weight in exact_weights]


def _build_schedule_df(spark: SparkSession, schedule: PfairSchedule) -> DataFrame:
    """Schedule every block. The driver collects only each window's minima, to carry them forward."""
    sc = spark.sparkContext
    window_size = _BLOCKS_PER_WINDOW
    num_windows = sum(schedule.blocks.values()) // window_size + 1
    num_tasks = min(num_windows, sc.defaultParallelism)
    windows_rdd = sc.range(num_windows, numSlices=num_tasks).map(
        lambda i: schedule.window(i, window_size)
    )
    windows, carried_minima = [], []
    for start, stop, minima in windows_rdd.collect():
        windows.append((start, stop, carried_minima))
        carried_minima = find_level_minima([*carried_minima, *minima])
    broadcast_windows = sc.broadcast(windows)

    def schedule_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for window_id in (i for batch in batches for i in batch[0].to_pylist()):
            if scheduled_blocks := list(
                schedule.turns(*broadcast_windows.value[window_id])
            ):
                *int_columns, selected = zip(*scheduled_blocks, strict=True)
                int64_columns = (
                    [n if n < 1 << 63 else None for n in column]
                    for column in int_columns
                )
                columns = [pa.array(column, pa.int64()) for column in int64_columns]
                yield pa.record_batch(
                    [*columns, pa.array(selected)], list(ScheduledBlock._fields)
                )

    window_ids_df = spark.range(num_windows, numPartitions=num_tasks)
    return materialize(
        window_ids_df.mapInArrow(schedule_windows, _SCHEDULE_SCHEMA), "mixture-turns"
    )
