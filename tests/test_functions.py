"""Test column expressions on synthetic edge cases, with ANSI mode on and off."""

from datetime import date, datetime, timezone

import pytest
from pyspark.sql.functions import col

from cropledger.functions.dates import (
    OPEN_END,
    parse_date,
    parse_end_date,
    timestamp_ntz_literal,
)
from cropledger.functions.numbers import (
    is_finite,
    is_positive,
    parse_whole_number,
    whole_count,
)
from cropledger.functions.rules import concat_failure_reasons
from cropledger.functions.text import fold, is_badly_spaced
from tests.frames import make_df
from tests.odd_tables import MALFORMED_DATE_STRINGS, INFINITY, NAN


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def check(request, spark, configure):
    """Return a function that asserts an expression's expected result for each input value."""
    configure({"spark.sql.ansi.enabled": request.param})

    def assert_results(expression, data_type: str, expected: dict) -> None:
        input_df = make_df(
            spark, f"value {data_type}", [(value,) for value in expected]
        )
        results = [row[0] for row in input_df.select(expression("value")).collect()]
        assert results == list(expected.values())

    return assert_results


def test_parse_date_accepts_only_valid_iso_dates(check):
    invalid = [
        *MALFORMED_DATE_STRINGS,
        None,
        "2023-02-29",
        "2024-03-01T00",
        "٢٠٢٤-03-01",
        "0000-01-01",
    ]
    check(
        parse_date,
        "string",
        {"2024-02-29": date(2024, 2, 29), **dict.fromkeys(invalid)},
    )


def test_unparseable_end_date_defaults_to_open_end(check):
    check(
        parse_end_date,
        "string",
        {"2024-01-02": date(2024, 1, 2), "x": OPEN_END, None: OPEN_END},
    )


def test_counts_are_truncated_toward_zero(check):
    invalid = dict.fromkeys([None, NAN, INFINITY, 2.0**63, -1e19], 0)
    check(whole_count, "double", {3.9: 3, -3.9: -3, -(2.0**63): -(2**63), **invalid})


def test_parse_whole_number_accepts_only_plain_decimals(check):
    invalid = dict.fromkeys(
        [None, "", "1e2", "1,5", "8 tables", "NaN", "7d", "\t7", "9" * 400], 0.0
    )
    check(
        parse_whole_number,
        "string",
        {"12": 12.0, " -3.9 ": -3.0, "+7.": 7.0, **invalid},
    )


def test_numeric_checks_reject_nan_and_infinity(check):
    check(
        is_positive,
        "double",
        {1e-99: True, 0.0: False, NAN: False, INFINITY: False, None: None},
    )
    check(is_finite, "double", {-1.0: True, NAN: False, -INFINITY: False, None: None})


def test_detects_leading_trailing_and_repeated_spaces(check):
    invalid = dict.fromkeys([" a", "a ", "a  b", "a\xa0\tb", "a\u2003\u3000"], True)
    valid = dict.fromkeys(["", "a b", "a\xa0", "\ta", "a\u200b\u200b"], False)
    check(is_badly_spaced, "string", {**invalid, **valid, None: None})


def test_fold_lowercases_only_ascii_letters(check):
    check(
        fold, "string", {" GH -1\xa0": "gh-1", "BÉLA\nİ": "bÉlaİ", " ": "", None: None}
    )


def test_failure_reasons_preserve_rule_order(check):
    def build_reasons(name):
        return concat_failure_reasons(
            {"Odd": col(name) % 2 == 1, "Large": col(name) > 5}
        )

    check(build_reasons, "int", {2: None, 3: "Odd; ", 7: "Odd; Large; ", None: None})


def test_run_times_use_farm_timezone(spark):
    dst_gap_time = datetime(2025, 3, 9, 2, 30)
    utc_time = datetime(2025, 6, 30, 18, tzinfo=timezone.utc)
    row = (
        spark.range(1)
        .select(timestamp_ntz_literal(dst_gap_time), timestamp_ntz_literal(utc_time))
        .first()
    )
    assert tuple(row) == (dst_gap_time, datetime(2025, 7, 1, 1))
