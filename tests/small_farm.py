"""A synthetic farm dataset small enough to verify every result by hand. All event dates are in 2025."""

from datetime import date, datetime
from pathlib import Path

from tests.odd_tables import write_table


def make_date(month: int, day: int = 1) -> date:
    return date(2025, month, day)


def make_timestamp(month: int, day: int = 1, hour: int = 8) -> datetime:
    return datetime(2025, month, day, hour)


def rows(columns: str, *values: tuple, **defaults) -> list[dict]:
    """Build row dicts from whitespace-separated column names and tuples, adding ``defaults`` to each."""
    return [
        {**defaults, **dict(zip(columns.split(), row, strict=True))} for row in values
    ]


SHEETS = {
    "vegetable_master": rows(
        "vegetable_variant vegetable_subcategory",
        ("Chili", "Trial Red Big Chili Ovrand"),
        ("Cherry", "Tomato Cherry"),
        ("Cherry", "Tomato Cherry"),
        ("Kale", "Kale"),
        vegetable_category="Hardy",
    ),
    # Kale has no SKU, and one variant name appears under two SKU codes.
    "harvest_master": rows(
        "sku_code sku_variant_name sku_name vegetable_variant",
        ("1", "Chili A", "Chili", "Chili"),
        ("2", "Chili B", "Chili", "Chili"),
        ("3", "Chili B", "Chili", "Chili"),
        ("4", "Cherry A", "Cherry", "Cherry"),
        sku_other_name="-",
        sku_category="Hardy",
    ),
    "gh_construction": rows(
        "gh_code site phase area_sqm gable holes_or_polybag",
        ("G1", "North", "I", 100.0, 4.0, 200),
        ("G2", "North", "II", 50.0, 2.0, 0),
        ("G3", "South", "I", 1.0, 1.0, 1),
        ("G3", "South", "I", 1.0, 1.0, 1),
    ),
    "batch_master": rows(
        """batch_id gh_name vegetable_variety batch_start_date transplant_date batch_end_date
        number_population""",
        ("B0", "G1", "Chili", "2025-01-01", "2025-01-10", "2025-05-10", 10.0),
        ("B1", "G1", "Chili", "2025-05-01", "2025-06-01", None, 30.9),
        ("B2", "G1", "Cherry", "#REF!", "2025-06-11", None, 10.0),
        ("B3", "G2", "Kale", "2025-06-01", "2025-06-21", None, None),
    ),
    # B1 has two open-ended stages. One B0 stage was synced three times, once with a changed value.
    "gh_status": rows(
        "batch_id gh_name vegetable_variety status start_date end_date actual_population synced_at",
        (
            "B0",
            "G1",
            "Chili",
            "growing",
            "2025-01-10",
            "2025-05-08",
            10.0,
            make_timestamp(1, 10),
        ),
        (
            "B0",
            "G1",
            "Chili",
            "growing",
            "2025-01-10",
            "2025-05-08",
            10.0,
            make_timestamp(1, 11),
        ),
        (
            "B0",
            "G1",
            "Chili",
            "growing",
            "2025-01-10",
            "2025-05-08",
            9.0,
            make_timestamp(6, 30),
        ),
        (
            "B0",
            "G1",
            "Chili",
            "finished",
            "2025-05-10",
            "2025-05-10",
            9.0,
            make_timestamp(5, 10),
        ),
        (
            "B1",
            "G1",
            "Chili",
            "growing",
            "2025-06-01",
            None,
            30.0,
            make_timestamp(6, 1),
        ),
        (
            "B1",
            "G1",
            "Chili",
            "harvesting",
            "2025-06-10",
            None,
            20.0,
            make_timestamp(6, 10),
        ),
        (
            "B2",
            "G1",
            "Cherry",
            "growing",
            "2025-06-11",
            "n/a",
            0.0,
            make_timestamp(6, 11),
        ),
        ("B3", "G2", "Kale", "growing", "2025-06-21", None, 5.0, make_timestamp(6, 21)),
    ),
    "daily_inbound": rows(
        "harvest_date batch_number gh_name sku_name harvester_name bruto_kg synced_at",
        ("2025-06-10", "B1", "G1", "Chili A", "Ana", 1.0, make_timestamp(6, 10)),
        ("2025-06-10", "B1", "G1", "Chili A", "Ana", 1.0, make_timestamp(6, 11)),
        ("2025-06-10", "B1", "G1", "Chili A", "Cy", 2.0, make_timestamp(6, 12)),
        ("2025-06-20", "B0", "G1", "Chili B", "Dee", 4.0, make_timestamp(6, 20)),
        ("2025-06-20", "B2", "G1", "Cherry A", "Bo", 2.0, make_timestamp(6, 21)),
        ("2025-06-20", "B9", "G3", "Chili A", None, 8.0, make_timestamp(6, 22)),
        ("2025-06-21", "B1", " G1", "Chili A", None, 16.0, make_timestamp(6, 29)),
        ("", "B1", "G1", "Chili A", None, 32.0, make_timestamp(6, 29)),
        ("2025-06-22", None, "G1", "Chili A", None, -1.0, make_timestamp(6, 1)),
    ),
    "pic_allocation": rows(
        "gh_name pic_1 agronomist hand_over_date end_date_helper",
        ("G1", "nan", "Eli", make_date(6, 1), None),
        ("G1", "Fay", "Eli", make_date(6, 15), date(2099, 12, 30)),
        ("G1", "Fay", "Eli", make_date(6, 16), None),
        ("G1", "Gus", "Eli", make_date(1, 1), make_date(6, 20)),
        ("G2", "Hal", "Ivy", make_date(1, 1), date(2099, 12, 31)),
    ),
    "ideal_yield": rows(
        "days_from_transplant cumulative_yield", (9, 0.1), (20, 0.5), (30, 2.0)
    ),
    # The first lot was regraded, and the last was synced twice.
    "packing_house": rows(
        """tanggal_proses tanggal_panen gh_actual harvest_name_final bruto_kg netto_kg waste_tangkai
        waste_buah_busuk synced_at""",
        (
            make_date(6, 11),
            make_date(6, 10),
            "G1",
            "Chili",
            3.15,
            3.0,
            0.15,
            None,
            make_timestamp(6, 11),
        ),
        (
            make_date(6, 11),
            make_date(6, 10),
            "G1",
            "Chili",
            3.15,
            2.0,
            0.15,
            1.0,
            make_timestamp(6, 12),
        ),
        (
            make_date(6, 22),
            make_date(6, 20),
            "G1",
            "Chili",
            1.85,
            1.5,
            0.35,
            None,
            make_timestamp(6, 22),
        ),
        (
            make_date(6, 25),
            make_date(6, 25),
            "G2",
            "Kale",
            5.0,
            None,
            None,
            None,
            make_timestamp(6, 25),
        ),
        (
            make_date(6, 25),
            make_date(6, 25),
            "G2",
            "Kale",
            5.0,
            None,
            None,
            None,
            make_timestamp(6, 25),
        ),
    ),
    "cogs_uom": rows(
        "unit_id unit_name_yes unit_name_conv rate_conv",
        ("1", "g", "g", 1.0),
        ("2", "kg", "g", 1000.0),
        ("3", "sack", "kg", 25.0),
        ("4", "sack", "kg", 50.0),
    ),
    # U2 was resynced with a different quantity. U3 is a return, and none of its amounts reconcile.
    "cogs_transaction": rows(
        """usage_id usage_location usage_date usage_month quantity_used units usage_value
        final_usage synced_at""",
        ("U1", "G1", make_date(3, 5), 3, 1.0, "sack", 10.0, 20.0, make_timestamp(3, 5)),
        ("U2", "G1", make_date(4, 5), 4, 9.0, "kg", 90.0, 180.0, make_timestamp(4, 5)),
        ("U2", "G1", make_date(4, 5), 4, 4.5, "kg", 45.05, 90.0, make_timestamp(4, 6)),
        (
            "U3",
            "Store",
            make_date(6, 5),
            5,
            -1.0,
            "box",
            -11.0,
            -5.0,
            make_timestamp(6, 5),
        ),
        item_name="Lime",
        site="North",
        unit_price=10.0,
        kurs=2.0,
    ),
    "mitra_group": [],
}


def write_small_farm(output_dir: Path, **overrides: list[dict]) -> str:
    """Write the farm's staging tables, replacing the rows of any table named in ``overrides``."""
    for table, table_rows in {**SHEETS, **overrides}.items():
        write_table(output_dir, table, table_rows)
    return str(output_dir)
