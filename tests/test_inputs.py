"""Tests for normalizing and validating tapes, model configs and input files."""

import json
import math
import re

import pytest

from poolspeed import (
    Output,
    model_from_config,
    pool_rejects,
    pool_tape,
    tape_from_columns,
)
from poolspeed.operators.configs import get_rejected_configs
from poolspeed.plans import inputs
from poolspeed.sources.json_tapes import parse_tapes
from poolspeed.sources.tables import read_table
from tests.support.awkward import BASE_TIMESTAMP, write_tables
from tests.support.compare import assert_results_equal, collect_rows, query_rows
from tests.support.plain import psa_path
from tests.support.stops import stopped_before_commit

DEFAULTS = {
    "age": None,
    "original_term": 360,
    "balance": 0.0,
    "wac": 0.0,
    "note_rate": 0.0,
}


def months_are_valid(age, term):
    return age is not None and all(-1 < months < 2**32 for months in (age, term or 0))


def parse_csv_line(columns, line):
    fields = [field.strip(" ") for field in line.split(",")]
    if "age" not in columns:
        return {"status": "no age column"}
    if len(fields) != len(columns):
        return {"status": "field count"}
    raw_values = dict(reversed(list(zip(columns, fields))))
    pool = dict(DEFAULTS)
    for name in DEFAULTS:
        if text := raw_values.get(name):
            is_number = re.fullmatch(
                r"[-+]?(\d+(\.\d*)?|\.\d+)(e[-+]?\d+)?", text, re.A | re.I
            )
            if not is_number or math.isinf(float(text)):
                return {"status": "bad value"}
            pool[name] = float(text)
    pool_id = raw_values.get("pool_id", "")
    is_valid_id = (
        re.fullmatch(r"[-+]?\d+", pool_id, re.A) and -(2**63) <= int(pool_id) < 2**63
    )
    if not is_valid_id or not months_are_valid(pool["age"], pool["original_term"]):
        return {"status": "bad value"}
    int_fields = {name: int(pool[name]) for name in ("age", "original_term")}
    return {"status": "ok", "pool_id": int(pool_id), **pool, **int_fields}


def parse_csv_tapes(data_dir):
    for file in query_rows(data_dir, "FROM tape_files WHERE file_format = 'csv'"):
        header, *lines = re.split(r"\r?\n", file["file_text"] or "")
        columns = [name.strip(" ") for name in header.split(",")]
        for line_no, line in enumerate(lines, 2):
            if line:
                yield {
                    "file_id": file["file_id"],
                    "line_no": line_no,
                    **parse_csv_line(columns, line),
                }


def parse_json_tape(text):
    """Parse a JSON tape and return its validation status and (age, term) pairs."""
    try:
        tape = json.loads(text or "", parse_constant=int)
    except ValueError:
        return "malformed", []
    if not isinstance(tape, dict):
        return "malformed", []
    fields = {name: tape[name] for name in DEFAULTS if tape.get(name) is not None}
    for values in fields.values():
        if not isinstance(values, list) or {type(v) for v in values} - {
            int,
            float,
            type(None),
        }:
            return "malformed", []
    if "age" not in fields:
        return "missing age", []
    if len({len(values) for values in fields.values()}) > 1:
        return "unequal lengths", []
    terms = fields.get("original_term", [None] * len(fields["age"]))
    return "ok" if terms else "empty", list(zip(fields["age"], terms))


def parse_json_tapes(data_dir):
    files = query_rows(data_dir, "FROM tape_files WHERE file_format = 'json'")
    return [(file["file_id"], *parse_json_tape(file["file_text"])) for file in files]


def test_missing_fields_use_defaults_and_months_are_truncated(spark):
    tape = pool_tape(
        tape_from_columns(spark, {"age": [12.7, -0.5, math.nan]}), "n_defaulted"
    )
    expected = [
        {**DEFAULTS, "pool_id": pool_id, "age": age, "n_defaulted": 4}
        for pool_id, age in enumerate([12, 0, None])
    ]
    assert_results_equal(tape, expected)
    assert_results_equal(pool_tape(tape), expected)


def test_out_of_range_float_term_is_rejected_not_defaulted(spark):
    tape = tape_from_columns(spark, {"age": [1, 1], "original_term": [1e30, -math.inf]})
    assert [row.reason for row in pool_rejects(tape).collect()] == [
        "term out of range"
    ] * 2


def test_tape_from_columns_rejects_unequal_lengths(spark):
    with pytest.raises(ValueError, match="length"):
        tape_from_columns(spark, {"age": [1, 2], "wac": [0.05]})


def test_pool_rejects_report_first_validation_error(spark, data_dir):
    expected = []
    for pool in query_rows(
        data_dir, "FROM pools ANTI JOIN valid_pools USING (pool_id)"
    ):
        error = {"reason": "term out of range", "bad_value": pool["original_term"]}
        if pool["age"] is None:
            error = {"reason": "age missing"}
        elif not 0 <= pool["age"] < 2**32:
            error = {"reason": "age out of range", "bad_value": pool["age"]}
        expected.append(
            {"pool_id": pool["pool_id"], "status": "invalid argument", **error}
        )
    rejects_df = inputs.pool_rejects(spark, data_dir)
    assert_results_equal(rejects_df.drop("detail"), expected)
    assert all(row.detail.startswith(row.reason) for row in rejects_df.collect())


def test_rejected_configs_match_model_constructor_errors(spark, data_dir):
    reasons = {"CONST_CPR": "bad cpr", "PSA": "bad speed", "REFI_SCURVE": "bad scurve"}
    rejects = {
        row.config_id: row for row in inputs.model_rejects(spark, data_dir).collect()
    }
    for config in collect_rows(
        read_table(spark, data_dir, "model_configs").drop("model_version")
    ):
        if reject := rejects.get(config["config_id"]):
            with pytest.raises(ValueError) as exc_info:
                model_from_config(config)
            assert reject.reason == reasons.get(config["model_type"], "unknown type")
            assert reject.detail[:18] == str(exc_info.value)[:18]
            has_finite_param = config["param"] is not None and math.isfinite(
                config["param"]
            )
            if reject.reason in ("bad cpr", "bad speed") and has_finite_param:
                assert reject.detail == str(exc_info.value)
        else:
            model_from_config(config)


def test_config_validation_supports_legacy_schema_without_scurve_columns(spark):
    rows = [(1, "PSA", 1.0), (2, "REFI_SCURVE", 1.0)]
    legacy_df = spark.createDataFrame(
        rows, "config_id bigint, model_type string, param double"
    )
    assert [
        (r.config_id, r.reason) for r in get_rejected_configs(legacy_df).collect()
    ] == [(2, "bad scurve")]


def test_csv_load_matches_reference_parser(spark, data_dir):
    assert_results_equal(
        inputs.csv_tape_load(spark, data_dir), list(parse_csv_tapes(data_dir))
    )


def test_csv_split_across_partitions_preserves_header_and_line_numbers(
    spark, tmp_path, setting
):
    setting("spark.sql.files.maxPartitionBytes", "500")
    lines = (f"{n % 50},{n}\r\n" + "\n" * (n % 7 == 0) for n in range(400))
    text = "age,pool_id\r\n" + "".join(lines)
    input_dir = write_tables(
        tmp_path, {"tape_files": [(1, "csv", BASE_TIMESTAMP, text + "1,2\r")]}
    )
    assert_results_equal(
        inputs.csv_tape_load(spark, input_dir), list(parse_csv_tapes(input_dir))
    )


def test_csv_load_strips_byte_order_mark_from_header(spark, tmp_path):
    file = (1, "csv", BASE_TIMESTAMP, "\ufeffpool_id,age\n7,5\n")
    input_dir = write_tables(tmp_path / "with space", {"tape_files": [file]})
    (row,) = inputs.csv_tape_load(spark, input_dir, f"{input_dir}/output").collect()
    assert (row.status, row.pool_id) == ("ok", 7)


def test_csv_rerun_loads_only_new_files(spark, tmp_path, output):
    # The invalid line is synthetic test data.
    first_file, second_file = [
        (n, "csv", BASE_TIMESTAMP, f"pool_id,age\n{n},5\n{n},n/a\n") for n in (1, 2)
    ]
    inputs.csv_tape_load(
        spark, write_tables(tmp_path / "a", {"tape_files": [first_file]}), output
    )
    combined_dir = write_tables(
        tmp_path / "b", {"tape_files": [first_file, second_file]}
    )
    with stopped_before_commit("rejected_lines", 2):
        inputs.csv_tape_load(spark, combined_dir, output)
    assert_results_equal(
        inputs.csv_tape_load(spark, combined_dir, output),
        list(parse_csv_tapes(combined_dir)),
    )
    job_output = Output(spark, output)
    assert job_output.table("pools").version == 2
    assert sorted(row.line for row in job_output.read("rejected_lines").collect()) == [
        "1,n/a",
        "2,n/a",
    ]


def test_json_validation_matches_reference_parser(spark, data_dir, output):
    expected = [
        {
            "file_id": file_id,
            "status": status,
            "n_pools": len(pools) or None,
            "n_bad": (
                sum(not months_are_valid(*pool) for pool in pools) if pools else None
            ),
        }
        for file_id, status, pools in parse_json_tapes(data_dir)
    ]
    assert_results_equal(inputs.json_tape_checks(spark, data_dir, output), expected)
    n_rejected = sum(row["status"] != "ok" for row in expected)
    assert Output(spark, output).read("rejected_files").count() == n_rejected


def test_json_projection_is_idempotent_and_keyed_by_row_number(spark, data_dir, output):
    tapes = parse_json_tapes(data_dir)
    expected = [
        {
            "file_id": file_id,
            "row_no": row_no,
            "t": t,
            "smm": smm,
            "cpr": 1 - (1 - smm) ** 12,
        }
        for file_id, _, pools in tapes
        for row_no, (age, term) in enumerate(pools)
        if months_are_valid(age, term)
        for t, smm in enumerate(psa_path(1, int(age), 12))
    ]
    inputs.json_tape_projection(spark, data_dir, output)
    assert_results_equal(inputs.json_tape_projection(spark, data_dir, output), expected)
    job_output = Output(spark, output)
    assert job_output.read("rejected_files").count() == sum(
        not pools for _, _, pools in tapes
    )
    n_pools = sum(len(pools) for _, _, pools in tapes)
    assert job_output.read("rejected_pools").count() == n_pools - len(expected) / 12


def test_json_well_formedness_check_handles_adversarial_input(spark):
    # Synthetic payloads crafted to bypass or break the check.
    expected_statuses = {
        '{"age":[1]}, {"envelope_seal": true}]} junk': "malformed",
        '{"age":[1]}, {"seal": "x"}] junk': "malformed",
        '{"age":[1]}], "items": [{"age":[2]}': "malformed",
        '{"age":[1]} {"age":[2]}': "malformed",
        '[{"age":[1]}]': "malformed",
        "null": "malformed",
        '{"age":[1],"envelope_seal":"x"}': "ok",
        '{"seal":{"a":[1]},"corrupt":"x","age":[1]}': "ok",
    }
    files_df = spark.createDataFrame(
        [(text, text) for text in expected_statuses], ["id", "file_text"]
    )
    assert (
        dict(parse_tapes(files_df).select("id", "status").collect())
        == expected_statuses
    )


def test_non_numeric_fields_are_flagged_not_defaulted(spark):
    raw_columns = {
        "age": ["n/a", "12.7", "3", "3", "3"],
        "original_term": ["360", " ", "NaN", "soon", None],
        "wac": ["0.05", "0.05", "0.05", "0.05", "6.25%"],
    }
    tape = tape_from_columns(spark, raw_columns)
    assert sorted(
        pool_rejects(tape).select("pool_id", "reason", "bad_value").collect()
    ) == [
        (0, "age missing", None),
        (2, "term out of range", None),
        (3, "term out of range", None),
    ]
    _, blank_term_row, *_, percent_wac_row = sorted(pool_tape(tape).collect())
    assert (blank_term_row.age, blank_term_row.original_term) == (
        12,
        360,
    ) and math.isnan(percent_wac_row.wac)
    nan_term_tape = tape_from_columns(spark, {"age": [1], "original_term": [math.nan]})
    assert pool_rejects(nan_term_tape).first().reason == "term out of range"
