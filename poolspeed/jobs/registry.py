"""Model registries in which each version is immutable once written."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poolspeed.models import Model, model_from_config
from poolspeed.models.configured import SCURVE_SCHEMA
from poolspeed.operators.configs import (
    get_registration_outcomes,
    get_unregistered_versions,
)
from poolspeed.sources.output import Output

_SUBMISSION_SCHEMA = "config_id bigint, model_name string, model_version bigint"
_REGISTRY_SCHEMA = (
    f"{_SUBMISSION_SCHEMA}, model_type string, param double, {SCURVE_SCHEMA}"
)
_REJECTION_SCHEMA = f"{_SUBMISSION_SCHEMA}, outcome string, frozen_config_id bigint"


def merge_into_registry(configs: DataFrame, output: str) -> DataFrame:
    """Add the new versions among ``configs`` to ``registry``, and return each config's outcome.

    Configs that are invalid or conflict with a registered version go to ``refused_configs``.
    Batches must arrive in ``config_id`` order; merging a batch is idempotent.
    """
    out = Output(configs.sparkSession, output)
    registry = out.table("registry", schema=_REGISTRY_SCHEMA)
    registry.append(get_unregistered_versions(configs, registry.read()))

    outcomes = get_registration_outcomes(configs, registry.read())
    rejections_table = out.table("refused_configs", schema=_REJECTION_SCHEMA)
    rejected_df = outcomes.where(F.col("outcome").isin("rejected", "conflict"))
    rejections_table.append(
        rejected_df.join(rejections_table.read(), "config_id", "left_anti")
    )
    return outcomes


def publish_version(
    model_df: DataFrame, output: str, name: str | None = None
) -> DataFrame:
    """Append the rows of a fitted model to ``models`` under the next ``model_version``.

    With ``name``, the single row becomes a config of that name, with the version as ``config_id``.
    """
    models = Output(model_df.sparkSession, output).table("models")
    version = F.lit(models.version + 1).cast("bigint")
    config_columns = {"config_id": version, "model_name": F.lit(name)} if name else {}
    models.append(model_df.withColumns({"model_version": version, **config_columns}))
    return models.read_writes(models.writes[-1:])


def load_version(
    spark: SparkSession, output: str, version: int | None = None, start_month: int = 1
) -> Model:
    """Load a fitted curve model from ``models`` for projection, by default the latest version.

    ``start_month`` is the calendar month of ``t = 0``, which only a behavioral model uses.
    """
    models = Output(spark, output).table("models")
    version = models.version if version is None else version
    rows = models.read().where(F.col("model_version") == version).take(2)
    if len(rows) != 1:
        raise ValueError(
            f"{output} does not hold exactly one model of version {version}"
        )
    return model_from_config(rows[0].asDict() | {"start_month": start_month})
