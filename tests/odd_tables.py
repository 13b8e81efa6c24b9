"""Generate small staging tables covering a wide range of edge cases and data quality issues.

All values are synthetic, and the malformed dates and whitespace-padded keys are deliberate. Values
are sampled from short lists to produce key collisions, ties and duplicate rows.
"""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from cropledger.sources.staging import SCHEMAS
from tests.frames import arrow_schema

NAN, INFINITY = float("nan"), float("inf")

VALID_DATES = [
    date(2023, 12, 30),
    date(2024, 2, 29),
    date(2024, 3, 1),
    date(2024, 12, 30),
] + [date(2025, 1, 2) + timedelta(days=13 * step) for step in range(13)]
EDGE_CASE_DATES = [
    None,
    date(2004, 5, 6),
    date(2042, 1, 1),
    date(2099, 12, 30),
    date(2099, 12, 31),
]
MALFORMED_DATE_STRINGS = [
    "",
    "31/01/2024",
    "2024-02-30",
    "2024-3-1",
    " 2024-03-01",
    "2024-03-01\n",
    "2024",
]
TIMESTAMPS = [
    datetime(2024, 3, 2, 8),
    datetime(2024, 12, 31, 23, 59, 59, 999999),
] * 2 + [
    datetime(2025, 1, 1),
    datetime(2025, 1, 4),
    datetime(2025, 1, 13),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 6, 30, 12),
]

# (typical values, edge-case values) for each kind of column.
DATE = VALID_DATES, EDGE_CASE_DATES
DATE_STRING_VALUES = [str(day) for day in VALID_DATES], [
    None,
    "0000-01-01",
    "2004-05-06",
    *MALFORMED_DATE_STRINGS,
]
END_DATE_STRING_VALUES = [None] * 6 + DATE_STRING_VALUES[0][6:], DATE_STRING_VALUES[
    1
] + ["2099-12-31"]
SYNCED_AT_VALUES = TIMESTAMPS, []
GREENHOUSE_VALUES = (
    ["G1"] * 4 + ["G2", "G3", "G4"],
    [None, "", "g1", " G1", "G2\xa0", "G\xa0 3", "G9", "X1"],
)
BATCH_VALUES = ["B1"] * 3 + [f"B{n}" for n in range(2, 9)], [
    None,
    "",
    "b1",
    "B1 ",
    "B  2",
    "B🌶",
    "Z999",
]
VARIETY_VALUES = ["V1", "V1", "V2", "V3"], [None, "", "V1 ", "V4", "V9"]
VARIANT_VALUES = ["S1", "S1", "S2", "S3", "S4"], [
    None,
    "",
    "s1",
    " S2",
    "S￮",
    "S🌶",
    "S_G1",
]
PRODUCT_VALUES = ["Chili", "Tomato"], [None, "", "Chili  Mix"]
PERSON_VALUES = ["Ana", "Béla", "Cy", "Dee"], [
    None,
    "",
    " ",
    "nan",
    "A na",
    "ANA",
    "BÉLA",
    "Ana, Cy",
]
WEIGHT_VALUES = [1.5, 2.25, 3.0, 4.75, 5.5, 6.0], [None, NAN, 0.0, -0.0, -7.5, 2500.0]
PLANT_COUNT_VALUES = [100.0, 250.0, 40.9], [
    None,
    NAN,
    0.0,
    -3.7,
    1e19,
    2.0**63,
    INFINITY,
]
AMOUNT_VALUES = [1.0, 2.0, 4.0, 8.0], [None, NAN, 0.0, -2.0, 8.015625]
LABEL_VALUES = ["a", "b"], [None, "", " "]
NOTE_VALUES = ["ok", None], [
    "",
    ' a "b", c\\',
    "two\nlines",
    "cr\r\nlf\r",
    "\\N",
    '"',
    "#",
    "é" * 5000,
]
UNIT_VALUES = ["g", "kg", "sack", "pallet"], [None, "", "loop", "pool", "stray"]
SKU_CODE_VALUES = [f"C{n}" for n in range(6)], [None, ""]
TABLE_COUNT_VALUES = ["12", " -3.9 ", "+.5", "7."], [None, "", "1e2", "8 tables"]

ROW_COUNTS = {
    "daily_inbound": 900,
    "packing_house": 500,
    "cogs_transaction": 300,
    "gh_status": 700,
    "batch_master": 70,
    "gh_construction": 25,
    "pic_allocation": 40,
    "mitra_group": 60,
    "harvest_master": 25,
    "vegetable_master": 12,
    "cogs_uom": 12,
    "ideal_yield": 60,
}

# Value pools keyed by "column" (any table) or "table.column". Other columns use LABEL_VALUES.
VALUES_BY_COLUMN = {
    **dict.fromkeys(
        ["harvest_date", "batch_start_date", "transplant_date"], DATE_STRING_VALUES
    ),
    **dict.fromkeys(["end_date", "batch_end_date"], END_DATE_STRING_VALUES),
    **dict.fromkeys(["usage_date", "hand_over_date"], DATE),
    **dict.fromkeys(["batch_id", "batch_number"], BATCH_VALUES),
    **dict.fromkeys(["gh_name", "gh_actual", "usage_location"], GREENHOUSE_VALUES),
    **dict.fromkeys(["vegetable_variety", "vegetable_variant"], VARIETY_VALUES),
    **dict.fromkeys(["harvest_variant_name", "sku_variant_name"], VARIANT_VALUES),
    **dict.fromkeys(["harvest_name_final", "item_name", "sku_name"], PRODUCT_VALUES),
    **dict.fromkeys(
        ["harvester_name", "leader", "block_leader", "agronomist"], PERSON_VALUES
    ),
    **dict.fromkeys(["pic", "pic_1", "pic_2"], PERSON_VALUES),
    **dict.fromkeys(["netto_kg", "waste_tangkai", "waste_buah_busuk"], WEIGHT_VALUES),
    **dict.fromkeys(["actual_harvest", "area_sqm", "gable"], WEIGHT_VALUES),
    **dict.fromkeys(["actual_population", "number_population"], PLANT_COUNT_VALUES),
    **dict.fromkeys(
        ["quantity_used", "unit_price", "usage_value", "kurs", "final_usage"],
        AMOUNT_VALUES,
    ),
    **dict.fromkeys(["rate_conv", "gh_yield", "cumulative_yield"], AMOUNT_VALUES),
    **dict.fromkeys(["units", "unit_name_yes", "unit_name_conv"], UNIT_VALUES),
    "synced_at": SYNCED_AT_VALUES,
    "daily_inbound.sku_name": VARIANT_VALUES,
    "daily_inbound.bruto_kg": (WEIGHT_VALUES[0], WEIGHT_VALUES[1] + [INFINITY]),
    "packing_house.bruto_kg": (WEIGHT_VALUES[0][:3], WEIGHT_VALUES[1]),
    "tanggal_proses": (VALID_DATES[3:6], EDGE_CASE_DATES),
    "tanggal_panen": (VALID_DATES[3:5], EDGE_CASE_DATES),
    "usage_id": ([f"U{n}" for n in range(90)], [None, "", " "]),
    "usage_month": ([1, 2, 3], [None, 13]),
    "status": (["growing", "finished", "exterminated"], [None, ""]),
    "start_date": (DATE_STRING_VALUES[0][5:10], DATE_STRING_VALUES[1]),
    "remarks": NOTE_VALUES,
    "batch_master.batch_id": (
        BATCH_VALUES[0][3:] + [f"B{n}" for n in range(10, 20)],
        BATCH_VALUES[1][:2],
    ),
    "nama_gh": (["House", "G9"], [None, ""]),
    "table_count": TABLE_COUNT_VALUES,
    "holes_or_polybag": ([500, 800], [None, 0]),
    "gh_code": ([f"X{n}" for n in range(9)], [None, " G1", "G\xa0 3", "G2 "]),
    "gh_code_lama": ([f"X{n}" for n in range(14)], [None, "G1"]),
    "end_date_helper": (VALID_DATES[8:] + EDGE_CASE_DATES * 2, []),
    "id_farmer": (list(range(30)), [None, -(2**62)]),
    "farmer_name": ([f"Farmer {n}" for n in range(25)], PERSON_VALUES[1]),
    "sku_code": SKU_CODE_VALUES,
    "vegetable_subcategory": (
        ["Red Big Chili X", "Hot Green Rawit Chili\rY\nZ", "Tomato Cherry", "Kale"],
        [None, "red big chili"],
    ),
    "days_to_panen": ([40], [None]),
    "unit_id": (["U5", "U6"], [None]),
    "days_from_transplant": ([*range(11, 200, 13), *range(0, 200, 13)], [None, -13]),
}

# Valid reference rows, so that the edge-case rows have something to join to.
VALID_ROWS = {
    "gh_construction": [
        {
            "gh_code": "G1",
            "site": "a",
            "area_sqm": 800.0,
            "gable": 8.0,
            "holes_or_polybag": 900,
        },
        {"gh_code": "G2", "gh_code_lama": "X0", "area_sqm": NAN, "holes_or_polybag": 0},
        {
            "gh_code": "G3",
            "gh_code_lama": "G3",
            "site": "a",
            "phase": "b",
            "area_sqm": 50.0,
        },
    ],
    "batch_master": [
        {
            "batch_id": "B1",
            "gh_name": "G1",
            "vegetable_variety": "V1",
            "number_population": 90.0,
            "batch_start_date": "2024-12-01",
            "transplant_date": "2024-12-20",
        },
    ],
    "cogs_uom": [
        {
            "unit_id": "U1",
            "unit_name_yes": unit,
            "unit_name_conv": target,
            "rate_conv": rate,
        }
        for unit, target, rate in [
            ("g", "g", 3.0),
            ("kg", "g", 1000.0),
            ("sack", "kg", 25.0),
            ("loop", "pool", 2.0),
            ("pool", "loop", 0.5),
        ]
    ],
}


def write_table(output_dir: Path, table: str, rows: list[dict]) -> None:
    """Write a staging table to Parquet, filling columns missing from a row with null."""
    arrow_table = pa.Table.from_pylist(rows, arrow_schema(SCHEMAS[table]))
    pq.write_table(arrow_table, output_dir / f"{table}.parquet")


def write_edge_case_tables(
    output_dir: Path, seed: int, base: Path | None = None
) -> str:
    """Write all twelve staging tables with generated rows, plus the rows in ``base`` if given."""
    rng = random.Random(seed)

    def sample_value(table: str, column: str):
        typical, edge_cases = VALUES_BY_COLUMN.get(
            f"{table}.{column}"
        ) or VALUES_BY_COLUMN.get(column, LABEL_VALUES)
        return rng.choice(edge_cases if edge_cases and rng.random() < 0.15 else typical)

    for table, row_count in ROW_COUNTS.items():
        columns = arrow_schema(SCHEMAS[table]).names
        rows = [
            {column: sample_value(table, column) for column in columns}
            for _ in range(row_count)
        ]
        rows += rng.choices(rows, k=row_count // 8) + VALID_ROWS.get(table, [])
        rows.append({"synced_at": datetime(2025, 2, 1)})
        if base:
            rows += pq.read_table(base / f"{table}.parquet").to_pylist()
        rng.shuffle(rows)
        write_table(output_dir, table, rows)
    return str(output_dir)


def write_empty_tables(output_dir: Path) -> str:
    """Write all twelve staging tables with no rows."""
    for table in ROW_COUNTS:
        write_table(output_dir, table, [])
    return str(output_dir)
