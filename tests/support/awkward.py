"""Small input tables that cover edge cases. All values are synthetic."""

import datetime as dt
import json
import math
import random
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from poolspeed.sources.tables import SCHEMAS

NAN, INF = math.nan, math.inf
BASE_TIMESTAMP = dt.datetime(2025, 9, 1, tzinfo=dt.UTC)
MICROSECOND = dt.timedelta(microseconds=1)
MONTHS = [dt.date(2024 + month // 12, month % 12 + 1, 1) for month in range(19)]

_POOLS_SCHEMA = """pool_id bigint, book_id bigint, servicer_id bigint, config_id bigint, age bigint,
    original_term bigint, balance double, wac double, note_rate double, price double,
    remarks string"""
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(15,2)": pa.decimal128(15, 2),
    "array<double>": pa.list_(pa.float64()),
}


def to_arrow_table(table_name: str, rows: list[tuple]) -> pa.Table:
    """Convert rows to an Arrow table using the named table's schema."""
    tokens = SCHEMAS.get(table_name, _POOLS_SCHEMA).split()
    schema = pa.schema(
        zip(tokens[::2], (_ARROW_TYPES[dtype.rstrip(",")] for dtype in tokens[1::2]))
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write each table as a single Parquet file and return the directory path."""
    data_dir.mkdir(exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(to_arrow_table(name, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate all eleven input tables, each with its rows in random order."""
    draw = random.Random(seed)
    builders = (
        _pools,
        _pool_updates,
        _tape_files,
        _loans,
        _remittances,
        _market_rates,
        _model_configs,
        _scenarios,
        _rate_points,
        _run_requests,
        _speed_quotes,
    )
    tables = {builder.__name__.lstrip("_"): builder(draw) for builder in builders}
    return {name: draw.sample(rows, len(rows)) for name, rows in tables.items()}


def _sample_with_outliers(draw, default, *outliers, share=0.15):
    return draw.choice(outliers) if draw.random() < share else default


def _add_duplicates(draw, rows):
    return rows + draw.choices(rows, k=len(rows) // 10) + rows[:1] * (len(rows) // 3)


def _random_book_id(draw):
    return draw.choice([1, 1, 1, 2, 3, -4, None])


def _random_loan_terms(draw):
    return (
        _sample_with_outliers(
            draw, draw.randrange(45), None, -1, 2**32, 2**32 - 1, 359, 400
        ),
        _sample_with_outliers(
            draw, draw.choice([None, 60, 180, 360, 480]), 0, -360, 999, 2**32, 2**32 - 1
        ),
        _sample_with_outliers(
            draw, draw.uniform(1e4, 1e7), None, 0.0, -5.0, NAN, INF, 0.01
        ),
        _sample_with_outliers(
            draw,
            draw.randrange(240, 720) / 8000,
            None,
            0.0,
            NAN,
            -INF,
            6.25,
            1.0,
            -0.01,
        ),
        _sample_with_outliers(draw, 0.05, None, NAN),
    )


def _pools(draw):
    terms = [_random_loan_terms(draw) for _ in range(60)]
    terms += [
        (360 - remaining_term, 360, 1e5, 0.06, 0.05)
        for remaining_term in (1, 1, 2, 12, 13)
    ]
    terms += [(29, 360, 2e6, wac, 0.05) for wac in (0.0, 1.0, 0.07, 0.07)]
    terms += [(0, 2**32 - 1, 1e5, 0.0, 0.0), (2**32 - 2, 2**32 - 1, 1e5, 1.0, 0.0)]
    return [
        (
            pool_id,
            _random_book_id(draw) if pool_id != 60 else 60,
            draw.choice([7, 7, 8, None]),
            _sample_with_outliers(draw, draw.randrange(1, 13), None, 20, 999),
            *pool_terms,
            _sample_with_outliers(
                draw,
                draw.choice([50.0, 200.0, 100.0, draw.uniform(85, 110)]),
                None,
                NAN,
                0.9,
            ),
            draw.choice([None, "", ' "é"\n ']),
        )
        for pool_id, pool_terms in enumerate(terms)
    ]


def _pool_updates(draw):
    delays = [dt.timedelta(hours=hours) for hours in (-1, 0, 0.01, 1, 12, 168, 240)]
    rows = []
    for update_id in range(240):
        changed_at = BASE_TIMESTAMP + dt.timedelta(hours=12 * draw.randrange(60))
        received_at = (
            changed_at + draw.choice(delays) + draw.choice([-1, 0, 0, 1]) * MICROSECOND
        )
        pool_id = _sample_with_outliers(draw, draw.randrange(20, 85), 3, share=1 / 3)
        is_deleted = draw.random() < 0.2
        rows.append(
            (
                update_id,
                pool_id,
                is_deleted,
                changed_at,
                received_at,
                _random_book_id(draw),
                *_random_loan_terms(draw),
            )
        )
    before_epoch = dt.datetime(1969, 12, 31, 23, 30, tzinfo=dt.UTC)
    rows.append(
        (900, 1, False, before_epoch, BASE_TIMESTAMP, 1, 5, 360, 1e6, 0.06, 0.05)
    )
    rows.append(
        (901, 200, False, BASE_TIMESTAMP, BASE_TIMESTAMP, 77, 5, 360, 1e6, 0.06, 0.05)
    )
    rows.append(
        (
            902,
            200,
            True,
            BASE_TIMESTAMP,
            BASE_TIMESTAMP,
            None,
            None,
            None,
            None,
            None,
            None,
        )
    )
    return _add_duplicates(draw, rows)


def _tape_files(draw):
    # Synthetic tape files that are deliberately malformed.
    numeric_values = [
        "5.",
        ".5",
        "-0.5",
        "+7",
        "1e2",
        "1E-1",
        "1e999",
        "-1",
        "4294967295.9",
        "4294967296",
    ]
    invalid_values = [
        "",
        " ",
        "n/a",
        "NaN",
        "Infinity",
        "6.25%",
        "١٢",
        "1d",
        "0x1p3",
        ".",
        "1e",
    ]
    invalid_values += ["\t1", "1 2"]
    csv_texts = [
        "pool_id,age\n"
        + "".join(f"1,{value}\n" for value in numeric_values + invalid_values),
        "pool_id,age,original_term\n"
        + "".join(f"1,2,{value}\n" for value in numeric_values + invalid_values),
        "wac,age,pool_id\r\n"
        + "".join(f"{value},2,1\r\n" for value in numeric_values + invalid_values),
        "age,pool_id\n1,-5\n1,5.0\n1,\n1,9223372036854775807\n1,9223372036854775808\n1,007",
        " age , memo,age,pool_id \n 3 ,é\rx,junk, 4\n"
        "\n\r\n   \n1,2\n1,2,3,4,5\nage,memo,age,pool_id",
        "pool_id,age\r\n1,2\r\n3,4\r",
        "pool_id,Age\n1,2\n",
        "age\n1\n",
        "\npool_id,age\n1,2\n",
        "pool_id,age",
        "",
        None,
    ]
    json_tapes = [
        {"age": [0, 12.7, -0.5, -1, None, 2**32, 1e30], "memo": "x", "pool_id": [1]},
        {"age": [1, 2, 3, 4], "original_term": [None, -1, 2**32, 360.5], "wac": None},
        {"age": [], "balance": []},
        {"age": [], "balance": [1]},
        {"age": [1], "note_rate": [1, 2]},
        {"age": None, "Age": [1]},
        {"wac": "high"},
        {},
        [{"age": [1]}],
        None,
        *(
            {"age": invalid}
            for invalid in (3, "", ["1"], ["NaN"], [""], [True], [[1]], [{}], {}, [NAN])
        ),
    ]
    valid_json = '{"age": [1]}'
    malformed_json = [
        valid_json[:-1],
        valid_json + " x",
        valid_json + "]}",
        valid_json * 2,
        f"{valid_json},{valid_json}",
        "{'age': [1]}",
    ]
    json_texts = [
        *map(json.dumps, json_tapes),
        *malformed_json,
        f"\n {valid_json}\n",
        valid_json,
        valid_json,
        "",
        " ",
        None,
    ]
    files = (
        [("csv", text) for text in csv_texts]
        + [("json", text) for text in json_texts]
        + [("CSV", "age")]
    )
    return [
        (file_id - 1, file_format, BASE_TIMESTAMP, text)
        for file_id, (file_format, text) in enumerate(files)
    ]


def _loans(draw):
    rows = [
        (
            loan_id,
            _sample_with_outliers(
                draw, draw.randrange(55, 75), 0, 0, 0, None, share=0.4
            ),
            *_random_loan_terms(draw)[:4],
            _sample_with_outliers(draw, draw.randrange(600, 800), None, 9999, -(2**31)),
            _sample_with_outliers(draw, draw.random(), None, NAN, INF, 1e300),
            draw.choice([None, True, False, False, False]),
        )
        for loan_id in range(400)
    ]
    return rows + [(400, 30, 7, 360, 0.1, 0.06, 700, 0.8, None)]


def _remittances(draw):
    def build_report(pool_id, month):
        exposure = Decimal(draw.randrange(10**6, 10**9)) / 100
        smm = _sample_with_outliers(
            draw, Decimal(draw.randrange(30 + 100 * (pool_id % 3))) / 3000, 0, 0, 1
        )
        prepaid = (exposure * smm).quantize(Decimal("0.01"))
        return (
            pool_id,
            _sample_with_outliers(draw, pool_id % 3, 3, share=0.05),
            MONTHS[month],
            BASE_TIMESTAMP,
            _sample_with_outliers(
                draw, 3 * pool_id + month, None, -1, 2**40, share=0.04
            ),
            _sample_with_outliers(
                draw, 0.04 + pool_id / 400, None, NAN, 6.25, share=0.04
            ),
            _sample_with_outliers(
                draw, exposure + 100, None, Decimal(0), Decimal(100), share=0.02
            ),
            _sample_with_outliers(draw, Decimal(100), None, share=0.01),
            _sample_with_outliers(
                draw, prepaid, None, Decimal(-1), exposure + 1, share=0.02
            ),
        )

    keys = [
        (pool_id, month)
        for pool_id in range(16)
        for month in range(19)
        if draw.random() > 0.03
    ]
    keys += draw.choices(keys, k=40) + [(2, 5)] * 150
    rows = [build_report(*key) for key in draw.sample(keys, len(keys))]
    zero_prepaid, scheduled = Decimal(0), Decimal(100)
    for month in range(4):
        no_prepay_fields = (
            MONTHS[month],
            BASE_TIMESTAMP,
            month,
            0.9,
            Decimal(1000 - 100 * month),
            scheduled,
            zero_prepaid,
        )
        rows.append((50, 9, *no_prepay_fields))
    return _add_duplicates(
        draw, [(report_id, *row) for report_id, row in enumerate(rows)]
    )


def _market_rates(draw):
    rates = {month: draw.randrange(400, 560) / 8000 for month in MONTHS[1:]}
    return list((rates | {MONTHS[3]: None, MONTHS[7]: NAN, MONTHS[9]: 6.0}).items())


def _model_configs(draw):
    null_params = (None,) * 5
    scurve_params = (0.05, 0.45, 0.0075, 400.0, 30.0)
    configs = [
        ("flat", 1, "CONST_CPR", 0.07, *null_params),
        ("flat", 2, "CONST_CPR", 0.0, *null_params),
        ("flat", 10, "CONST_CPR", 1.0, *null_params),
        ("ramp", None, "PSA", 1.0, 0.9, 0.1, NAN, INF, -3.0),
        ("ramp", 1, "PSA", 20.0, *null_params),
        ("Ramp", 1, "PSA", INF, *null_params),
        ("refi", 1, "REFI_SCURVE", NAN, *scurve_params),
        ("refi", 2, "REFI_SCURVE", None, 0.0, 0.9, 0.00601, 9e4, 0.0),
        ("odd", 1, "REFI_SCURVE", None, 0.1, 0.3, -0.01, -200.0, 37.5),
        (None, 1, "PSA", 0.0, *null_params),
        ("ramp", -1, "PSA", 2.0, *null_params),
        ("ramp", 2**32, "PSA", 3.0, *null_params),
        ("ramp", 0, "PSA", 1.0, *null_params),
        ("ramp", 0, "CONST_CPR", 1.0, *null_params),
        ("refi", 1, "REFI_SCURVE", 5.0, *scurve_params),
        ("refi", 2, "REFI_SCURVE", None, *scurve_params),
        *(
            ("flat", 1, "CONST_CPR", invalid, *null_params)
            for invalid in (1.5, -0.02, NAN, None)
        ),
        *(
            ("late", 1, "PSA", invalid, *null_params)
            for invalid in (-0.75, -INF, NAN, None)
        ),
        ("late", 1, "PSA", 1.25, *null_params),
        *(
            ("typo", 1, invalid, 1.0, *scurve_params)
            for invalid in ("psa", "PSA ", "HAZARD", None)
        ),
        ("refi", 3, "REFI_SCURVE", 1.0, *null_params),
        ("refi", 4, "REFI_SCURVE", None, 0.5, 0.2, *scurve_params[2:]),
        ("refi", 5, "REFI_SCURVE", None, 0.05, NAN, *scurve_params[2:]),
        ("refi", 6, "REFI_SCURVE", None, *scurve_params[:4], INF),
    ]
    return [
        (config_id, *config, BASE_TIMESTAMP)
        for config_id, config in enumerate(configs, 1)
    ]


def _generate_rate_path(draw, n_months):
    return [
        round(0.055 + 0.02 * math.sin(t / 7) + draw.gauss(0, 0.002), 3)
        for t in range(n_months)
    ]


def _scenarios(draw):
    return [
        (-1, "too short", 0.5, _generate_rate_path(draw, 11)),
        (
            2,
            "null in month 36",
            0.2,
            [*_generate_rate_path(draw, 36), None, *_generate_rate_path(draw, 360)],
        ),
        (3, "negative rate", NAN, [*_generate_rate_path(draw, 359), -0.01]),
        (4, "bad after the horizon", 1.0, [*_generate_rate_path(draw, 360), NAN]),
        (5, None, 0.1, [0.0] * 180 + [1.0] * 180),
        (6, "one month short", None, _generate_rate_path(draw, 359)),
        (7, "infinite", 0.1, [INF] * 360),
        (8, "empty", 0.1, []),
        (9, "null", 0.1, None),
    ]


def _rate_points(draw):
    def random_publish_time():
        return BASE_TIMESTAMP + dt.timedelta(days=draw.randrange(6))

    path_lengths = {1: 360, 2: 1100, 3: 359, 4: 120, 5: 360, 6: 60, 7: 130, 8: 125}
    rows = [
        (scenario_id, t, rate, random_publish_time())
        for scenario_id, length in path_lengths.items()
        for t, rate in enumerate(_generate_rate_path(draw, length))
        if (scenario_id, t) != (5, 179)
    ]
    for _ in range(900):
        rows.append(
            (
                2,
                draw.randrange(9),
                draw.choice([0.01, 0.09, NAN]),
                random_publish_time(),
            )
        )
    rows += [
        (4, t, 0.05, random_publish_time())
        for t in (-1, 1024, 1025, 2**63 - 1, -(2**63))
    ]
    rows += [(9, 0, rate, random_publish_time()) for rate in (None, NAN, INF)]
    return rows + [
        (10, 1, 5.5, random_publish_time()),
        (1, 360, NAN, random_publish_time()),
    ]


def _run_requests(draw):
    rows = [
        (
            request_id,
            BASE_TIMESTAMP + dt.timedelta(hours=12 * draw.randrange(60)),
            _sample_with_outliers(draw, _random_book_id(draw), 999, share=0.05),
            _sample_with_outliers(draw, draw.randrange(1, 13), None, 20, 999),
            draw.choice([None, 2, 3, 4, 4, 8, 9, 999]),
            _sample_with_outliers(
                draw, draw.choice([1, 12, 36, 37, 361]), None, 0, -12
            ),
        )
        for request_id in range(150)
    ]
    return _add_duplicates(draw, rows)


def _speed_quotes(draw):
    april_start = dt.datetime(2025, 4, 1, tzinfo=dt.UTC)
    day_boundaries = [april_start + dt.timedelta(days) for days in (-60, -30, 0, 1, 45)]
    return [
        (
            quote_id,
            _sample_with_outliers(draw, draw.randrange(12), 2, 2, 999, share=0.4),
            draw.choice(
                ["Øre", " øre", "ØRE ", "Alder", "Birch", "\tBirch", " ", None]
            ),
            draw.choice(day_boundaries) - draw.randrange(2) * MICROSECOND,
            draw.choice(["CPR", " cpr", "SMM ", "smm", "PSA", "psa", "ABS", None]),
            _sample_with_outliers(
                draw, draw.random(), None, NAN, INF, -0.1, 0.0, 1.0, 25.0, share=0.3
            ),
            draw.choice([None, [], [0.0, 1.0, None, NAN, -0.5, 1.5, 0.06]]),
        )
        for quote_id in range(400)
    ]
