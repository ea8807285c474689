"""Exactly-once processing of a queue of projection requests."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poolspeed import status
from poolspeed.operators.partitioning import clamp_task_count
from poolspeed.operators.requests import validate_requests, project_requests
from poolspeed.operators.sweep import assign_block
from poolspeed.sources.output import Output

_SPEEDS_SCHEMA = """request_id bigint, pool_id bigint, config_id bigint, model_version bigint,
    scenario_id bigint, t bigint, smm double, wave int"""
_LEDGER_SCHEMA = (
    "request_id bigint, status string, status_code int, n_pools bigint, wave int"
)
_VALUES_PER_TASK = 20_000_000


def run_requests(
    requests: DataFrame,
    configs: DataFrame,
    scenarios: DataFrame,
    pools: DataFrame,
    output: str,
    values_per_wave: int = 10**12,
) -> DataFrame:
    """Run the requests that are not yet in the ``ledger``, and return all committed ``speeds``.

    The queue is processed in batches (waves) of about ``values_per_wave`` monthly speeds. Each wave
    writes its speeds, then commits its completed and rejected requests to the ledger. Wave numbers
    come from the ledger version, so if a wave is interrupted between the two writes, the next run
    overwrites its partition instead of appending duplicates.
    """
    out = Output(requests.sparkSession, output)
    speeds = out.table("speeds", partition_by=["wave"], schema=_SPEEDS_SCHEMA)
    ledger = out.table("ledger", schema=_LEDGER_SCHEMA)
    pending = requests.dropDuplicates(["request_id"]).join(
        ledger.read(), "request_id", "anti"
    )
    queue = out.store("queue", validate_requests(pending, configs, scenarios, pools))

    is_accepted = F.col("status") == status.OK
    value_count = F.when(
        is_accepted, F.col("n_pools") * F.col("horizon").cast("double")
    ).otherwise(0)
    n_values = queue.agg(F.sum(value_count)).first()[0]
    n_waves = 0 if n_values is None else max(1, math.ceil(n_values / values_per_wave))
    for wave_index in range(n_waves):
        wave_id = F.lit(ledger.version + 1)
        wave_requests = queue.where(assign_block(["request_id"], n_waves) == wave_index)
        n_tasks = clamp_task_count(queue, n_values / n_waves / _VALUES_PER_TASK)
        projected = project_requests(
            wave_requests.where(is_accepted), scenarios, pools, n_tasks
        )
        wave_partition = out.spark.range(1).withColumn("wave", wave_id)
        speeds.replace_partitions(
            projected.withColumn("wave", wave_id), cleared=wave_partition
        )
        ledger.append(wave_requests.withColumn("wave", wave_id))
    return speeds.read().where(F.col("wave") <= ledger.version).drop("wave")
