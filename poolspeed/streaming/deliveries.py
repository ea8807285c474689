"""Streaming ingestion of tapes from an inbox. The checkpoint tracks processed files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poolspeed import status
from poolspeed.models import Model
from poolspeed.operators.projection import check_horizon, project
from poolspeed.operators.tape import pool_rejects
from poolspeed.sources.csv_tapes import POOL_COLUMNS, add_line_numbers, parse_lines
from poolspeed.sources.json_tapes import parse_tapes, explode_tape_pools
from poolspeed.streaming.job import StreamJob


class CsvTapeLoad(StreamJob):
    """Loads ``stream_lines`` into the typed ``pools`` table and invalid lines into ``rejected_lines``."""

    _LINE = "file_id bigint, file_name string, line_no bigint, status string"
    _POOL = """pool_id bigint, age bigint, original_term bigint, balance double, wac double,
        note_rate double"""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.pools = self.output.table("pools", schema=f"{self._LINE}, {self._POOL}")
        self.rejects = self.output.table(
            "rejected_lines", schema=f"{self._LINE}, line string"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = parse_lines(add_line_numbers(batch_df)).persist()
        is_valid = F.col("status") == status.OK
        try:
            self.pools.append(parsed_df.where(is_valid).hint("rebalance"), batch_id)
            self.rejects.append(parsed_df.where(~is_valid).hint("rebalance"), batch_id)
        finally:
            parsed_df.unpersist()

    def result(self) -> DataFrame:
        """Return the status of every line, with pool columns populated for valid lines."""
        lines_df = self.pools.read().unionByName(
            self.rejects.read(), allowMissingColumns=True
        )
        return lines_df.select("file_id", "line_no", "status", *POOL_COLUMNS)


class JsonTapeProjection(StreamJob):
    """Projects tapes from ``stream_whole_files`` into ``speeds``, keyed by file and row number.

    Invalid files and pools are written to ``rejected_files`` and ``rejected_pools``.
    """

    _KEY = ("file_id", "row_no")
    _SCHEMA = "file_id bigint, row_no bigint, t bigint, smm double, cpr double"

    def __init__(self, spark: SparkSession, output: str, model: Model, horizon: int):
        super().__init__(spark, output)
        check_horizon(horizon)
        self.speeds = self.output.table("speeds", schema=self._SCHEMA)
        self._model = model
        self._horizon = horizon

    def plan(self, files_df: DataFrame) -> DataFrame:
        return parse_tapes(files_df)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        pools_df = explode_tape_pools(batch_df)
        speeds_df = project(
            self._model, pools_df, self._horizon, key=self._KEY, skip_invalid=True
        )
        rejected_files_df = batch_df.where(F.col("status") != status.OK).select(
            "file_id", "file_name", "status"
        )
        rejected_pools_df = pool_rejects(pools_df, key=self._KEY)
        self.output.side_by_side(
            lambda: self.speeds.append(speeds_df, batch_id),
            lambda: self.output.table("rejected_files").append(
                rejected_files_df.hint("rebalance"), batch_id
            ),
            lambda: self.output.table("rejected_pools").append(
                rejected_pools_df.hint("rebalance"), batch_id
            ),
        )

    def result(self) -> DataFrame:
        return self.speeds.read()
