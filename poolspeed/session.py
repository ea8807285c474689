"""SparkSession defaults for this library. Using them is optional; any session works."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column operation slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_DEFAULTS_LOCK = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, use the one from ``spark-submit``."""
    builder = SparkSession.builder.appName("poolspeed").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def default_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily set a Spark config value, unless the session already defines it.

    The setting is reference-counted across concurrent jobs and unset when the last one exits.
    """
    ref_count_key = f"spark.poolspeed.usersOf.{name}"
    with _DEFAULTS_LOCK:
        ref_count = int(spark.conf.get(ref_count_key, "0"))
        use_default = ref_count > 0 or spark.conf.get(name, None) is None
        if use_default:
            spark.conf.set(name, value)
            spark.conf.set(ref_count_key, str(ref_count + 1))
    if not use_default:
        yield
        return
    try:
        yield
    finally:
        with _DEFAULTS_LOCK:
            if remaining_refs := int(spark.conf.get(ref_count_key)) - 1:
                spark.conf.set(ref_count_key, str(remaining_refs))
            else:
                spark.conf.unset(ref_count_key)
                spark.conf.unset(name)
