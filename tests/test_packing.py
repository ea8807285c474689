"""Tests that packed amounts round-trip losslessly, whether or not the values are correlated."""

import math
import sys
from itertools import product

import numpy as np
import pytest

from poolspeed.sources.packing import pack_amounts
from poolspeed.sources.stored import StoredTable
from poolspeed.sources.tables import create_local_df

SCHEMA = "opening double, fee double, closing double, key bigint"
EDGE_CASE_DOUBLES = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    5e-324,
    sys.float_info.max,
    1.0,
    -49.0,
]


def packed(spark, rows):
    return pack_amounts(
        create_local_df(spark, rows, SCHEMA), "opening", "closing", ["fee"]
    )


def to_comparable_rows(rows):
    """Return sorted row reprs, so that 0.0 differs from -0.0 and NaN compares equal to NaN."""
    return sorted(repr(tuple(row)) for row in rows)


def test_arbitrary_doubles_round_trip_exactly(spark, output):
    rng = np.random.default_rng(7)
    random_bit_doubles = np.frombuffer(rng.bytes(2000 * 3 * 8)).reshape(-1, 3).tolist()
    uncorrelated_amounts = rng.uniform(0, 1e7, (2000, 3)).tolist()
    amounts = [
        *product(EDGE_CASE_DOUBLES, repeat=3),
        *random_bit_doubles,
        *uncorrelated_amounts,
    ]
    rows = [(*values, key) for key, values in enumerate(amounts)]
    StoredTable(spark, output).replace(packed(spark, rows))
    stored_df = StoredTable(spark, output).read()
    assert stored_df.schema == create_local_df(spark, [], SCHEMA).schema
    assert to_comparable_rows(stored_df.collect()) == to_comparable_rows(rows)


def test_preserves_duplicate_rows_and_null_keys(spark, output):
    rows = [(10.0, 1.0, 9.0, key) for key in (1, 1, None, None)]
    table = StoredTable(spark, output, partition_by=["key"])
    table.replace(packed(spark, rows))
    table.append(packed(spark, rows))
    assert to_comparable_rows(table.read().collect()) == to_comparable_rows(rows * 2)


def test_empty_table_preserves_schema(spark, output):
    table = StoredTable(spark, output)
    table.replace(packed(spark, []))
    for stored_df in (table.read(), table.read_writes([])):
        assert stored_df.schema == create_local_df(spark, [], SCHEMA).schema
        assert stored_df.isEmpty()


def test_unpacked_versions_stay_readable_and_mixed_appends_are_rejected(spark, output):
    v1_rows = [(10.0, 1.0, 9.0, 1)]
    v2_rows = [(9.0, 0.9, 8.1, 1)]
    table = StoredTable(spark, output)
    table.replace(create_local_df(spark, v1_rows, SCHEMA))
    table.replace(packed(spark, v2_rows))
    with pytest.raises(ValueError, match="other columns"):
        table.append(create_local_df(spark, v1_rows, SCHEMA))
    assert to_comparable_rows(table.read(version=1).collect()) == to_comparable_rows(
        v1_rows
    )
    assert to_comparable_rows(table.read().collect()) == to_comparable_rows(v2_rows)
