"""Regression against golden runs: results that are frozen once per model version."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poolspeed.operators.audit import TOLERANCE, diff_runs, summarize_diffs
from poolspeed.sources.output import Output
from poolspeed.sources.stored import StoredTable


def golden_table(output: Output) -> StoredTable:
    """The golden runs, partitioned by model version."""
    return output.table("golden", partition_by=["model_version"])


def freeze_golden(speeds: DataFrame, output: str) -> DataFrame:
    """Add to ``golden`` the model versions that it lacks, and return the whole table.

    A version that is already there is never touched, whatever ``speeds`` holds for it.
    """
    golden = golden_table(Output(speeds.sparkSession, output))
    if golden.version:
        existing_partitions = golden.partitions.collect()
        speeds = speeds.where(
            ~F.col("model_version").isin(
                [row.model_version for row in existing_partitions]
            )
        )
    golden.append(speeds)
    return golden.read()


def reconcile_runs(
    golden: DataFrame,
    candidate: DataFrame,
    output: str,
    key: Sequence[str] = ("model_version", "pool_id", "t"),
    tolerance: float = TOLERANCE,
    versions: DataFrame | None = None,
) -> DataFrame:
    """Write and return two runs' ``differences``, and write pass/fail ``verdicts`` per version.

    Pass the golden run's ``versions``, if known, to avoid an extra scan.
    """
    out = Output(golden.sparkSession, output)
    differences = out.store("differences", diff_runs(golden, candidate, key, tolerance))
    out.store(
        "verdicts",
        summarize_diffs(differences, golden if versions is None else versions),
    )
    return differences
