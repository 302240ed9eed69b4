"""Small synthetic test tables with edge-case values, duplicate keys and deliberately malformed lines."""

import json
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from loanloom.schemas import (
    APPLICATION,
    INSTALLMENT,
    PREVIOUS,
    RECORD_TYPES,
    RecordType,
)

HOT_BORROWER = 7
HOT_LOAN = 1007

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}
COLUMNS = {
    **{record_type.table: record_type.columns for record_type in RECORD_TYPES},
    "application_test": APPLICATION.columns,
    "feed_lines": {"line_id": "bigint", "sent_at": "timestamp", "line_text": "string"},
    "csv_lines": {
        "line_id": "bigint",
        "file_kind": "string",
        "file_name": "string",
        "line_no": "bigint",
        "line_text": "string",
    },
}

_BORROWERS = [-3, 0, *range(1, 150), 2**40, 2**62]
_LOANS = [*range(1000, 1200), 2**41]
_TEXTS = [
    "M",
    "F",
    "m",
    " F",
    "Y",
    "Cash loans",
    "Revolving loans",
    "Other",
    "",
    " ",
    'a, "b"',
    "é",
    "é",
    "😀",
]
_TEXTS += [
    "￮",
    "x=y",
    "back\\slash",
    "null",
    "NaN",
    "#1",
    "it's",
    "a\uffffb",
    "long " * 2000,
]
_DOUBLES = [0.0, -0.0, 0.5, 0.25, 1.0, -12.75, 1e-7, 3e6, 1999999.996, math.nan]
_INTEGERS = [0, 0, 1, 1, 2, -1, -700, 365243, 2**31 - 1, -(2**31)]
_NULL_RATES = {
    "own_car_age": 0.7,
    "wallsmaterial_mode": 0.6,
    "livingarea_avg": 0.45,
    "commonarea_avg": 1.0,
}

_MISTYPED_VALUES = [
    "n/a",
    "12",
    "NaN",
    "",
    1.0,
    2.5,
    3,
    2**31,
    True,
    [1],
    {"type": "application"},
]
_MALFORMED_LINES = [
    "",
    "  ",
    "null",
    "7",
    '"text"',
    "[]",
    "{}",
    "{",
    "not json",
    "{'type': 'application'}",
    "line\nbreak",
]
_BAD_FIELDS = ["n/a", " 1", "1 ", "1.5", "1e3", "+4", "007", "2147483648"]
_BAD_FIELDS += ["NaN", "nan", "Infinity", "1d", ".5", "5.", "-"]


def write_tables(
    output_dir: Path, tables: dict[str, list[dict]], n_files: int = 1
) -> str:
    """Write all six tables to ``output_dir`` as Parquet. Tables missing from ``tables`` are written empty."""
    for name, columns in COLUMNS.items():
        schema = pa.schema(
            [(column, _ARROW_TYPES[sql_type]) for column, sql_type in columns.items()]
        )
        (output_dir / f"{name}.parquet").mkdir(parents=True)
        for part in range(n_files):
            arrow_table = pa.Table.from_pylist(
                tables.get(name, [])[part::n_files], schema
            )
            pq.write_table(
                arrow_table, output_dir / f"{name}.parquet" / f"part-{part}.parquet"
            )
    return str(output_dir)


def _sample_skewed_key(rng: random.Random, hot_key: int, keys: list[int]) -> int:
    return hot_key if rng.random() < 1 / 3 else rng.choice(keys)


def _generate_row(
    rng: random.Random, record_type: RecordType, **overrides: object
) -> dict:
    def generate_value(name: str, sql_type: str) -> object:
        if rng.random() < _NULL_RATES.get(name, 0.1):
            return None
        if sql_type == "double":
            return (
                rng.choice(_DOUBLES) if rng.random() < 0.3 else round(rng.random(), 4)
            )
        if sql_type == "string":
            common_value = {
                "name_contract_type": "Cash loans",
                "flag_own_realty": "Y",
            }.get(name, "F")
            return common_value if rng.random() < 0.5 else rng.choice(_TEXTS)
        return rng.choice(_INTEGERS)

    row = {
        name: generate_value(name, sql_type)
        for name, sql_type in record_type.columns.items()
    }
    keys_and_target = {
        "sk_id_curr": _sample_skewed_key(rng, HOT_BORROWER, _BORROWERS),
        "sk_id_prev": _sample_skewed_key(rng, HOT_LOAN, _LOANS),
        "target": int(rng.random() < 0.3),
    }
    if record_type is INSTALLMENT and keys_and_target["sk_id_prev"] == HOT_LOAN:
        keys_and_target |= {"num_instalment_version": 1, "num_instalment_number": 1}
    return (
        row
        | {name: value for name, value in keys_and_target.items() if name in row}
        | overrides
    )


def _generate_feed_line(rng: random.Random) -> str:
    record_type = rng.choice(RECORD_TYPES)
    kind, data = record_type.collection, {}
    for name, value in _generate_row(rng, record_type).items():
        if rng.random() < 0.04:
            data[name.upper()] = rng.choice(_MISTYPED_VALUES)
        elif value == value and (value is not None or rng.random() < 0.5):
            data[name.upper()] = value
    extra_fields = {
        "IS_VERIFIED": True,
        "ORIGIN": {"SK_ID_CURR": 1},
        "TAGS": [],
        "EMPTY": None,
        "amt_credit": 1,
        "A.B": 1,
    }
    data |= dict(rng.sample(sorted(extra_fields.items(), key=str), rng.randrange(3)))
    envelope = [("type", kind), ("data", data)]
    rng.shuffle(envelope)
    text = json.dumps(dict(envelope), ensure_ascii=rng.random() < 0.5)
    if rng.random() < 0.8:
        return text
    return rng.choice(
        [
            rng.choice(_MALFORMED_LINES),
            text[: rng.randrange(len(text))],
            text + rng.choice([" x", text, "," + text, "]", "}"]),
            f"[{text}]",
            f" \t{text} ",
            text.replace(f'"{kind}"', f'"\\u00{ord(kind[0]):x}{kind[1:]}"'),
            json.dumps(
                {"type": rng.choice([None, 5, kind.upper(), [kind]]), "data": data}
            ),
            json.dumps(
                {
                    "type": kind,
                    "data": rng.choice([None, "withheld", [data], json.dumps(data)]),
                }
            ),
            json.dumps({"TYPE": kind, "DATA": data}),
        ]
    )


def _generate_csv_line(rng: random.Random, record_type: RecordType) -> str:
    def format_field(value: object) -> str:
        text = "" if value is None else "NaN" if value != value else str(value)
        return (
            '"' + text.replace('"', '""') + '"'
            if "," in text or '"' in text or rng.random() < 0.1
            else text
        )

    fields = [format_field(value) for value in _generate_row(rng, record_type).values()]
    corruption_draw = rng.random()
    if corruption_draw < 0.2:
        fields[rng.randrange(len(fields))] = rng.choice(_BAD_FIELDS)
    elif corruption_draw < 0.3:
        fields = rng.choice(
            [[], [" "], fields[:-1], [*fields, ""], ["", *fields[1:]], ["1"] * 25_000]
        )
    return ",".join(fields)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all six tables. The hot borrower and installment keys cover about a third of their tables."""
    rng = random.Random(seed)
    borrower_ids = rng.sample(_BORROWERS, 140)
    payments = [_generate_row(rng, INSTALLMENT) for _ in range(500)]
    start = datetime(2024, 3, 4, 8, tzinfo=UTC)
    timestamps = [None, start, datetime(1969, 12, 31, 23, 59, 30, tzinfo=UTC)]
    timestamps += [start + timedelta(seconds=rng.uniform(0, 600)) for _ in range(30)]

    files = {
        ("notes", "notes.csv"): ['A,"B,C",', "1,x,", "3000000000,2,", "1"],
        ("notes", "bare.csv"): ["OTHER"],
    }
    for record_type in RECORD_TYPES:
        header = ",".join(record_type.columns).upper()
        for file_index, (header_line, n_lines) in enumerate(
            [(header, 100), (header.lower(), 20), (header, 0)]
        ):
            lines = [_generate_csv_line(rng, record_type) for _ in range(n_lines)]
            files[record_type.table, f"{record_type.table}_{file_index}.csv"] = [
                header_line,
                *lines,
                *lines[:5],
            ]
    csv_lines = [
        {"file_kind": kind, "file_name": name, "line_no": line_no, "line_text": text}
        for (kind, name), texts in files.items()
        for line_no, text in enumerate(texts, 1)
    ]
    return {
        "application_train": [
            _generate_row(rng, APPLICATION, sk_id_curr=borrower_id)
            for borrower_id in borrower_ids[:120]
        ],
        "application_test": [
            _generate_row(rng, APPLICATION, sk_id_curr=borrower_id)
            for borrower_id in borrower_ids[120:]
        ],
        "previous_application": [
            _generate_row(rng, PREVIOUS, sk_id_prev=loan_id)
            for loan_id in rng.sample(_LOANS, 100)
        ],
        "installments_payments": payments + payments[:50],
        "feed_lines": [
            {
                "line_id": line_id,
                "sent_at": rng.choice(timestamps),
                "line_text": _generate_feed_line(rng),
            }
            for line_id in rng.sample([*range(-50, 5000), 2**50], 700)
        ],
        "csv_lines": [
            {"line_id": 3 * index, **line} for index, line in enumerate(csv_lines)
        ],
    }
