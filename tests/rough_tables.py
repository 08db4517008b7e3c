"""Small test tables with many edge-case values. All rows are synthetic and deliberately corrupted."""

import datetime
import itertools
import math
import random
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from immolake.schema import DETAIL_FLAGS, RAW_COLUMNS, ROOM_COLUMNS, TABLE_TYPES

_TYPES = {
    **TABLE_TYPES,
    "events": {
        "event_id": "bigint",
        "ts": "timestamp_ntz",
        "user_id": "bigint",
        "event_type": "string",
        "value": "double",
        "props": "string",
    },
}
_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(15,2)": pa.decimal128(15, 2),
    "decimal(12,2)": pa.decimal128(12, 2),
    "decimal(10,2)": pa.decimal128(10, 2),
}
_FILES_PER_TABLE = 3

_EDGE_CASE_IDS = [
    None,
    "",
    "0",
    "0",
    "A1",
    "A1 ",
    " A1",
    "a1",
    "é" * 20,
    "🏠" * 20,
    "x" * 21,
]
_TITLES = [
    None,
    "",
    " Duplex dans VILLA ",
    "Village, vue mer",
    'Bel "appartement"',
    "Bureau\\terrain\\",
    "deux\nlignes",
    "retour\r\nchariot\r",
    "شقة للبيع 🏠",
    "nan",
    "#1",
    "mot " * 2500 + "terrain",
]
_RAW_CITIES = [None, "", " \t", "Fès", "FE\u0300S\xa0", "Rabat", "Aïn  Leuh", "unknown"]
_RAW_CITIES += ["Casablanca", " CASA", "Grand Càsa", "casablanca"]
_DISTRICTS = [None, None, "", "Anfa", "anfa", "Anfa ", "Agdal", "unknown", "Ｚ", "🏠"]
_RAW_DATES = [
    None,
    None,
    "",
    "hier",
    "2024-02-30",
    "15/01/2024",
    "2024-1-5",
    "2024-01-05 24:00:00",
]
_RAW_DATES += [
    "2024-02-29",
    "\u20032023-12-31 ",
    "2024-01-05 23:59:59",
    "2025-06-01",
    "2024-03-31",
]
_RAW_NUMBERS = [
    None,
    None,
    "",
    " ",
    "12d",
    "1,5",
    "950 000",
    "NaN",
    "Infinity",
    "1e999",
    "٣",
    ".",
]
_RAW_NUMBERS += [
    "0",
    "-0",
    "-3",
    "+2.",
    ".5",
    "2.5",
    "\xa0120\t",
    "1.2e+06",
    "3000000000",
]
_EDGE_CASE_DOUBLES = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -5.0,
    0.125,
    1e-7,
    99999999.999,
    1e13,
]
_CLASSES = ["economique", "moyen", "haut_standing", "luxe", "unknown"]
_DAYS = [
    datetime.date(year, month, 1) + datetime.timedelta(days)
    for year in (2023, 2024, 2025)
    for month in (1, 2, 3, 5, 6, 12)
    for days in (-2, -1, 0, 14)
]


def write_table(table_dir, column_types, rows):
    """Write dict rows round-robin across several Parquet files. Missing columns become null."""
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in column_types.items()}
    )
    table_dir.mkdir(exist_ok=True)
    for part in range(_FILES_PER_TABLE):
        pq.write_table(
            pa.Table.from_pylist(rows[part::_FILES_PER_TABLE], schema),
            table_dir / f"{part}.parquet",
        )


def write_dataset(data_dir, **tables):
    """Write all tables to a data directory and return its path. Omitted tables are written empty."""
    for name, column_types in _TYPES.items():
        write_table(data_dir / f"{name}.parquet", column_types, tables.get(name, []))
    return str(data_dir)


def generate_tables(seed=7):
    """Generate the rows of every table, keyed by table name."""
    rng = random.Random(seed)
    return {
        "annonces_csv": _generate_source_lines(rng),
        "stg_annonces": _generate_raw_listings(rng),
        "annonces_clean": _assign_ids(
            rng, "row_id", [_generate_silver_row(rng) for _ in range(300)]
        ),
        **_generate_warehouse_tables(rng),
        "load_logs": _assign_ids(
            rng, "log_id", [_generate_audit_entry(rng) for _ in range(120)]
        ),
        "events": rng.choices([_generate_event(rng) for _ in range(150)], k=220),
    }


def _assign_ids(rng, id_column, rows):
    """Assign increasing IDs with small and large gaps, from negative to beyond 32 bits, then shuffle the rows."""
    gaps = (rng.choice([1, 1, 2, 5000, 2**34]) for _ in rows)
    ids = itertools.accumulate(gaps, initial=-(2**35))
    rows_with_ids = [{**row, id_column: row_id} for row, row_id in zip(rows, ids)]
    rng.shuffle(rows_with_ids)
    return rows_with_ids


def _maybe_edge_case(rng, default, edge_cases):
    return default if rng.random() < 0.75 else rng.choice(edge_cases)


def _random_timestamp(rng):
    return datetime.datetime(2023, 12, 30) + datetime.timedelta(
        hours=rng.randrange(40) * 23
    )


def _generate_raw_row(rng):
    is_rental = rng.random() < 0.4
    price = rng.randrange(10, 200) * (64 if is_rental else 16384)
    return {
        "annonce_id": _maybe_edge_case(rng, f"A{rng.randrange(150)}", _EDGE_CASE_IDS),
        "date_publication": rng.choice(_RAW_DATES),
        "titre": rng.choice(_TITLES),
        "ville": rng.choice(_RAW_CITIES),
        "quartier": rng.choice(_DISTRICTS),
        "type_bien": rng.choice([None, None, " ", "Villa\t", "villa", "APPARTEMENT"]),
        "transaction": _maybe_edge_case(
            rng, " Location" if is_rental else "VENTE", [None, None, "", "troc"]
        ),
        "prix": _maybe_edge_case(rng, str(price), _RAW_NUMBERS),
        "surface": _maybe_edge_case(
            rng, str(rng.choice([8, 15, 30, 40, 80, 150, 151])), _RAW_NUMBERS
        ),
        **{
            name: _maybe_edge_case(rng, str(rng.randrange(5)), _RAW_NUMBERS)
            for name in ROOM_COLUMNS
        },
        "annee_construction": _maybe_edge_case(
            rng, str(rng.choice([1990, 2010, 2031])), _RAW_NUMBERS
        ),
    }


def _generate_raw_listings(rng):
    rows = [_generate_raw_row(rng) for _ in range(260)]
    rows += rng.choices(rows, k=20) + [rows[0]] * 140
    rng.shuffle(rows)
    timestamped_rows = [
        {**row, "loaded_at": _random_timestamp(rng)} for row in [{}, {}, *rows]
    ]
    return _assign_ids(rng, "row_id", timestamped_rows)


def _generate_source_lines(rng):
    def format_csv_field(value):
        value = rng.choice(["", "N/A", "null"]) if value is None else value
        should_quote = rng.random() < 0.1 or any(char in value for char in ',"\n')
        return '"' + value.replace('"', '""') + '"' if should_quote else value

    columns_by_file = {
        "plain.csv": RAW_COLUMNS,
        "a b/é=%20.csv": RAW_COLUMNS[::-1],
        "_short.csv": RAW_COLUMNS[:9],
        "long.csv": (*RAW_COLUMNS, "agence"),
        "twice.csv": ("prix", "prix"),
    }
    lines = [
        ("header only.csv", '\ufeff"prix",ville'),
        ("broken.csv", '"prix'),
        ("blank.csv", ""),
    ]
    lines += [
        ("broken.csv", "1"),
        *((file_name, ",".join(cols)) for file_name, cols in columns_by_file.items()),
    ]
    for file_name in rng.choices(list(columns_by_file), [6, 4, 3, 1, 1], k=220):
        row, header = _generate_raw_row(rng), ",".join(columns_by_file[file_name])
        line = ",".join(
            format_csv_field(row.get(column)) for column in columns_by_file[file_name]
        )
        truncated_line = line[: len(line) // 3]
        malformed_lines = [
            "",
            " ",
            header,
            truncated_line,
            line + ",",
            line + ',"a,b"',
            f'x"{line}',
        ]
        lines.append((file_name, _maybe_edge_case(rng, line, malformed_lines)))
    return _assign_ids(
        rng, "line_id", [{"file_name": name, "line_text": text} for name, text in lines]
    )


def _generate_silver_row(rng):
    flags = (*DETAIL_FLAGS, "luxury", "is_anomaly")
    city = rng.choice(["casablanca", "fes"])
    return {
        "annonce_id": _maybe_edge_case(rng, f"A{rng.randrange(200)}", _EDGE_CASE_IDS),
        "date_publication": rng.choice([None, None, datetime.date(2020, 7, 7), *_DAYS]),
        "titre": rng.choice(_TITLES),
        "ville": _maybe_edge_case(rng, city, [None, "", "é" * 100, "v" * 101]),
        "quartier": rng.choice([*_DISTRICTS, "q" * 201]),
        "type_bien": _maybe_edge_case(
            rng, rng.choice(["villa", "appartement"]), [None, "", "t" * 51]
        ),
        "transaction": _maybe_edge_case(
            rng, rng.choice(["vente", "location"]), [None, "nan", "Vente"]
        ),
        "prix": _maybe_edge_case(
            rng, rng.randrange(1, 9) * 1000.25, _EDGE_CASE_DOUBLES
        ),
        "surface": _maybe_edge_case(
            rng, rng.randrange(20, 200) / 2, _EDGE_CASE_DOUBLES
        ),
        "prix_par_m2": _maybe_edge_case(
            rng, rng.randrange(1, 10**6) / 8, _EDGE_CASE_DOUBLES
        ),
        **{
            name: _maybe_edge_case(rng, 1, [None, -1, 2**31 - 1])
            for name in ROOM_COLUMNS
        },
        "annee_construction": rng.choice([None, 2000, 2031]),
        **{flag: _maybe_edge_case(rng, False, [True, None]) for flag in flags},
        "age_estime": rng.choice([None, -5, 26]),
        "categorie_surface": rng.choice([None, "petit", "grand"]),
        "categorie_prix": rng.choice([None, *_CLASSES]),
    }


def _generate_warehouse_tables(rng):
    def build_dimension_rows(table_name, *column_values):
        key_column, *columns = TABLE_TYPES[table_name]
        rows = [dict(zip(columns, row)) for row in itertools.product(*column_values)]
        return _assign_ids(rng, key_column, rows)

    def sample_foreign_key(table_name):
        key_column = next(iter(TABLE_TYPES[table_name]))
        is_valid = rng.random() < 0.93
        return {
            key_column: (
                rng.choice(tables[table_name])[key_column]
                if is_valid
                else rng.choice([None, 2**62])
            )
        }

    def sample_amount():
        cents = _maybe_edge_case(
            rng, rng.randrange(1, 40) * 250_001, [None, 0, -150, 1, 9_999_999_999]
        )
        return None if cents is None else Decimal(cents) / 100

    dates = [
        dict(
            date_publication=d,
            year=d.year,
            quarter=(d.month + 2) // 3,
            month=d.month,
            day=d.day,
        )
        for d in _DAYS
    ]
    booleans = [False, True]
    tables = {
        "dim_date": _assign_ids(rng, "date_id", dates),
        "dim_localisation": build_dimension_rows(
            "dim_localisation", ["casablanca", "fes", "Fes"], ["Anfa", "unknown", "🏠"]
        ),
        "dim_bien": build_dimension_rows(
            "dim_bien",
            ["appartement", "villa"],
            [None, 2000],
            [1],
            [1],
            [None, 1],
            [26],
        ),
        "dim_transaction": build_dimension_rows(
            "dim_transaction", ["location", "vente"]
        ),
        "dim_category": build_dimension_rows(
            "dim_category", _CLASSES, [None, "petit"], [None, *booleans]
        ),
        "subdim_anomalie_detail": build_dimension_rows(
            "subdim_anomalie_detail", booleans, *[[False]] * 7, booleans
        ),
    }
    listing_ids = sorted(
        {*_EDGE_CASE_IDS[1:], *(f"A{number}" for number in range(100, 700))}
    )
    anomaly_rows = [
        {
            "annonce_id": listing_id,
            "is_anomaly": rng.random() < 0.3,
            "detail_id": detail_id or 2**62,
        }
        for listing_id in listing_ids
        for detail_id in sample_foreign_key("subdim_anomalie_detail").values()
    ]
    tables["dim_anomalies"] = _assign_ids(rng, "anomalie_id", anomaly_rows)

    facts = []
    for listing_id in listing_ids:
        fact = {
            "annonce_id": listing_id,
            "prix": sample_amount(),
            "surface": sample_amount(),
            "prix_par_m2": sample_amount(),
        }
        for dimension in tables:
            fact |= sample_foreign_key(dimension)
        facts += [fact] * _maybe_edge_case(rng, 1, [1, 2, 5])
    return {**tables, "fact_annonces": facts}


def _generate_audit_entry(rng):
    return {
        "layer": _maybe_edge_case(
            rng, rng.choice(["bronze", "silver", "gold"]), [None, "Gold", "gold"]
        ),
        "table_name": rng.choice([None, "some.table"]),
        "rows_loaded": rng.choice([None, 0, 1500, 2**31 - 1, -7]),
        "load_status": _maybe_edge_case(rng, "SUCCESS", [None, "FAILED", "success"]),
        "error_message": rng.choice([None, "first line\nsecond line"]),
        "logged_at": rng.choice([None, _random_timestamp(rng)]),
    }


def _generate_event(rng):
    return {
        "event_id": rng.randrange(120),
        "ts": rng.choice([None, _random_timestamp(rng)]),
        "user_id": _maybe_edge_case(rng, rng.randrange(40), [None, 1]),
        "event_type": rng.choice([None, None, "", " View", "view", "CLICK\xa0"]),
        "value": _maybe_edge_case(rng, rng.randrange(400) / 4, _EDGE_CASE_DOUBLES),
        "props": rng.choice([None, "{}"]),
    }
