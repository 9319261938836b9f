"""A small, fully synthetic dataset of edge cases that still satisfy the table constraints.

The data is skewed: one item, id, duplicate group, chart and note each account for a large share of their table.
Timestamps tie and fall on boundaries, some loads are future-dated, and text is deliberately malformed.
"""

from __future__ import annotations

from datetime import date
from pathlib import Path
from random import Random

from supplytrace.functions.dates import MICROSECOND, utc
from supplytrace.schema import BILLING, DELIVERIES, PURCHASES, STAGES, Stage
from tests.building import day, hour, write_dataset

CODES = [
    "HOT",
    "hot",
    "HOT ",
    "",
    "Ñ+1",
    "\U0001f489",
    "￮",
    *[f"ITEM-{n}" for n in range(20)],
]
NAMES = [
    "Gasa 10 cm",
    "gasa  10cm",
    " GASA 10 CM ",
    "Gása 10 cm",
    "Gása 10 cm",
    "Gasas 10 cm",
    "Gasa 1 cm",
]
NAMES += [
    "",
    " ",
    "x",
    "\U0001f489",
    "asa 10 cm",
    "Gsaa 10 cm",
    'línea\n"dos"',
    "x" * 300,
    "x" * 299 + "y",
]
UNITS = ["pieza", "vial", "blíster", "blíster", "Pieza", ""]
PARTIES = ["Norte", "Norte", " norte ", "NORTE", "Súr", "\tSúr", ""]
QUANTITIES = [
    "1",
    "1",
    "1",
    "2",
    "2",
    "3",
    "0.10",
    "0.20",
    "-0.30",
    "0",
    "-1",
    "45.55",
    "9999999999.99",
]
DATES = [day(n) for n in range(-8, 8)] + [day(30 * n) for n in range(-4, 4)]
DATES += [date(1969, 12, 31), date(2024, 2, 29), date(2025, 10, 15), date(2026, 1, 31)]
LOAD_TIMESTAMPS = [
    utc(2025, 11, 30),
    utc(2026, 1, 1) - MICROSECOND,
    utc(2026, 1, 1),
    utc(2026, 3, 1),
    utc(2026, 3, 22),
]
LOAD_TIMESTAMPS += [utc(2126, 1, 1)]
BATCH_IDS = ["00123", "123", "a/b c=%", "", "Z", "z"]

EXPORT_EDGE_CASES = {
    "fecha": [
        "2026-1-02",
        "2026-02-30",
        "0000-01-01",
        "2026-01-02\n",
        " 2026-01-02",
        "٢٠٢٦-01-02",
        "2024-02-29",
    ],
    "cantidad": [
        "1,5",
        "1e3",
        "+1",
        "1.",
        ".5",
        "1.005",
        "12345678901",
        "-0",
        "0001.50",
        "1.5\n",
        "9999999999.99",
    ],
    "updated_at": [
        *[
            f"2026-01-02 {time}"
            for time in (
                "24:00:00",
                "10:00:60",
                "10:00",
                "10:00:00Z",
                "10:00:00.1234567",
            )
        ],
        *[
            f"2026-01-02 10:00:00.5{zone}"
            for zone in ("+18:00", "-18:01", "+03:60", "-00:30", "+3:00")
        ],
        "0000-00-00 00:00:00",
        "2026-02-29 10:00:00",
    ],
}


def write_edge_case_dataset(folder: Path, seed: int = 0) -> str:
    """Write the dataset into ``folder`` and return its path."""
    rng = Random(seed)
    tables = {}
    for stage in STAGES:
        tables[stage.name], tables[stage.raw_name] = _make_source_and_raw_rows(
            rng, stage
        )
    catalog = [
        {
            "codigo": code,
            "nombre": NAMES[n % len(NAMES)],
            "unidad": rng.choice(UNITS),
            "familia": PARTIES[n % 7],
        }
        for n, code in enumerate([*CODES[:-3], "IDLE"])
    ]
    return write_dataset(
        folder,
        **tables,
        insumos=catalog,
        ingest_state=_make_ingest_state(),
        existencias=_make_stock_snapshots(rng),
        backfill_entregas=_make_export_rows(rng),
    )


def _make_movement(rng: Random, stage: Stage, row_id: int) -> dict:
    first_col, second_col = stage.content[-2:]
    party_col, document_col = (
        (second_col, first_col) if stage is BILLING else (first_col, second_col)
    )
    return {
        "id": row_id,
        "insumo_codigo": rng.choice(rng.choice([CODES[:1], CODES[:5], CODES])),
        "insumo_nombre": rng.choice(NAMES),
        "fecha": rng.choice(DATES),
        "cantidad": rng.choice(QUANTITIES),
        "unidad": rng.choice(UNITS),
        party_col: rng.choice(PARTIES),
        document_col: rng.choice(
            ["BULK", "BULK", "BULK", "", *[f"DOC-{rng.randrange(8)}"] * 4]
        ),
        "updated_at": hour(9 + 24 * rng.randrange(-6, 7))
        + rng.choice([-1, 0, 0, 1]) * MICROSECOND,
    }


def _make_source_and_raw_rows(
    rng: Random, stage: Stage
) -> tuple[list[dict], list[dict]]:
    ids = [-(2**63), -1, 0, 2**63 - 1, *range(1, 400 if stage is DELIVERIES else 200)]
    source_rows = [_make_movement(rng, stage, row_id) for row_id in ids]
    source_rows += [source_rows[5] | {"id": 10**12 + n} for n in range(90)]
    raw_rows = []
    for row in [
        *source_rows,
        *[_make_movement(rng, stage, 5000 + n) for n in range(40)],
    ]:
        for load_index in rng.sample(
            range(len(LOAD_TIMESTAMPS)), rng.choice([0, *[1] * 10, 2, 2, 3, 4])
        ):
            corrected_col = rng.choice(stage.columns[1:])
            correction = (
                {corrected_col: _make_movement(rng, stage, 0)[corrected_col]}
                if rng.random() < 0.3
                else {}
            )
            raw_rows.append(
                row
                | correction
                | {
                    "_ingested_at": LOAD_TIMESTAMPS[load_index],
                    "_batch_id": BATCH_IDS[load_index],
                }
            )
    hot_key_versions = [_make_movement(rng, stage, 7) for _ in range(70)]
    raw_rows += [
        rng.choice(hot_key_versions)
        | {"_ingested_at": hour(2 + n / 100), "_batch_id": "long"}
        for n in range(250)
    ]
    raw_rows += [raw_rows[0]] * 250
    rng.shuffle(raw_rows)
    return source_rows, raw_rows


def _make_ingest_state() -> list[dict]:
    """Build ingest state with a rewound deliveries watermark, no clinical loads and one unknown table."""
    columns = ("table_name", "watermark", "last_batch_id", "last_ingested_at")
    entries = [
        (PURCHASES.name, hour(1000), "123", utc(2026, 3, 31, 6)),
        (DELIVERIES.name, hour(81) + MICROSECOND, "00123", hour(0)),
        (DELIVERIES.name, hour(105), "z", hour(27)),
        (DELIVERIES.name, hour(9), "", hour(54) + MICROSECOND),
        (DELIVERIES.name, hour(9), "", hour(54) + MICROSECOND),
        (BILLING.name, hour(33), "Z", utc(2226, 1, 1)),
        ("other", hour(5), "z", hour(0)),
        ("other", hour(4), "z", hour(100)),
    ]
    return [dict(zip(columns, entry, strict=True)) for entry in entries]


def _make_stock_snapshots(rng: Random) -> list[dict]:
    def make_snapshot_row(position_id: int, hours: float) -> dict:
        location = rng.choice(
            [{"sector": "A", "asignado_a": None}] * 5
            + [{"sector": None, "asignado_a": "A"}]
        )
        return location | {
            "id": position_id,
            "insumo_codigo": rng.choice(["HOT"] * 8 + [None, "unknown"]),
            "cantidad": rng.choice([0, 0, 0, 5, 5, -1, None]),
            "estado": rng.choice(["free", "free", "free", "Free", "", None, None]),
            "captured_at": hour(hours),
        }

    hour_offsets = [
        -5000,
        -4000,
        -3000,
        -2000,
        -1000,
        -400,
        -200,
        -73,
        -72,
        -1,
        0,
        23.999,
        24,
        95,
        96,
    ]
    rows = [
        make_snapshot_row(position_id, hours)
        for position_id in range(12)
        for hours in hour_offsets
        if rng.random() < 0.8
    ]
    rows += [make_snapshot_row(99, 30 + n / 7) for n in range(140)]
    return rows + [rows[3]] * 100


def _make_export_rows(rng: Random) -> list[dict]:
    valid_row = {
        "insumo_codigo": "HOT",
        "fecha": "2026-01-02",
        "cantidad": "1.5",
        "updated_at": "2026-01-02 10:00:00",
    }
    rows = [
        valid_row | {name: value}
        for name, values in EXPORT_EDGE_CASES.items()
        for value in values
    ]
    rows += [valid_row | {name: None} for name in DELIVERIES.columns] * 2
    rows += [
        valid_row | {"id": rng.randrange(9), "insumo_codigo": code} for code in CODES
    ]
    return rows + [valid_row | {"id": 1}] * 80
