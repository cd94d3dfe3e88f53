from __future__ import annotations

import math
import random
import unicodedata
from datetime import datetime
from decimal import ROUND_HALF_EVEN, Decimal

import pytest
from pyspark.sql.types import LongType

from tests.by_hand import MISSING_WORDS
from tests import by_hand
from tests.awkward_tables import NUMBERS
from tidymill import functions
from tidymill.functions.text import WHITE_SPACE
from tidymill.session import overridden
from tidymill.sources import from_columns


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def apply(spark, request):
    """Yield a helper that evaluates a column function on a list of values, with and without ANSI mode."""

    def evaluate(column_fn, values, data_type="string"):
        df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
        return [row[0] for row in df.select(column_fn("value")).collect()]

    with overridden(spark, {"spark.sql.ansi.enabled": request.param}):
        yield evaluate


def test_normalize_missing_requires_exact_match(apply):
    non_missing = ["na", "NA ", " ", "none", "0"]
    assert apply(functions.normalize_missing, non_missing) == non_missing
    assert set(apply(functions.normalize_missing, [*MISSING_WORDS, None])) == {None}


def test_coerce_numeric_accepts_only_finite_decimal_literals(apply):
    assert (
        apply(
            functions.coerce_numeric, ["+3", "03", "3.0", ".3e1", "3.", " 3\t", "30E-1"]
        )
        == [3.0] * 7
    )
    invalid_values = ["NaN", "inf", "1d", "2f", "0x10", "2,5", "1e999", "-1e999", ""]
    assert set(apply(functions.coerce_numeric, invalid_values)) == {None}


def test_coerce_numeric_matches_python_reference_on_random_strings(apply):
    rng = random.Random(1)
    texts = [
        *NUMBERS,
        *(
            "".join(rng.choices("0011259..eE+- d", k=rng.randint(1, 7)))
            for _ in range(3000)
        ),
    ]
    assert apply(functions.coerce_numeric, texts) == [
        by_hand.number(text) for text in texts
    ]


def test_whole_number_truncates_toward_zero_within_int64_range(apply):
    numbers = [2.7, -1.5, -0.4, 2.0**63, -(2.0**63), math.nan, math.inf, None]
    assert apply(functions.whole_number, numbers, "double") == [
        2,
        -1,
        0,
        None,
        -(2**63),
        None,
        None,
        None,
    ]


def test_parse_as_long_preserves_precision(apply):
    texts = [str(2**63 - 1), str(2**53 + 1), " 7 ", "1001.0", "1e3", "junk", str(2**64)]
    expected = [2**63 - 1, 2**53 + 1, 7, 1001, 1000, None, None]
    assert apply(lambda text: functions.parse_as(text, LongType()), texts) == expected


def test_clip_preserves_null_and_supports_single_bound(apply):
    values = [-1.0, 0.1, 0.9, None]
    assert apply(lambda value: functions.clip(value, 0, 0.3), values, "double") == [
        0,
        0.1,
        0.3,
        None,
    ]
    assert apply(lambda value: functions.clip(value, upper=0.3), values, "double") == [
        -1,
        0.1,
        0.3,
        None,
    ]


def test_clip_returns_null_for_nan(apply):
    assert apply(lambda value: functions.clip(value, 0, 0.3), [math.nan], "double") == [
        None
    ]


def test_ratio_returns_null_for_zero_denominator(apply):
    assert apply(
        lambda value: functions.ratio(value, value), [2.0, 0.0, None], "double"
    ) == [1.0, None, None]


@pytest.mark.parametrize("decimals", [0, 1])
def test_round_half_even_matches_python_decimal(apply, decimals):
    values = [step / 20 for step in range(-200, 201)]
    rounding_unit = Decimal(1).scaleb(-decimals)
    expected = [
        float(Decimal(repr(value)).quantize(rounding_unit, ROUND_HALF_EVEN))
        for value in values
    ]
    assert (
        apply(
            lambda value: functions.round_half_even(value, decimals), values, "double"
        )
        == expected
    )


def test_whitespace_matches_unicode_definition():
    separators = {
        chr(code)
        for code in range(0x110000)
        if unicodedata.category(chr(code)).startswith("Z")
    }
    assert set(WHITE_SPACE) == separators | set("\t\n\v\f\r\x85")


def test_strip_text_trims_only_leading_and_trailing_whitespace(apply):
    texts = [
        f"{WHITE_SPACE}a  b{WHITE_SPACE}",
        WHITE_SPACE,
        "\N{ZERO WIDTH SPACE}a ",
        "\x1fa",
        None,
    ]
    assert apply(functions.strip_text, texts) == [
        "a  b",
        "",
        "\N{ZERO WIDTH SPACE}a",
        "\x1fa",
        None,
    ]


def test_coerce_datetime_returns_null_for_invalid_or_malformed_dates(apply):
    texts = [
        "2025-02-30",
        "2025-1-5",
        " 2025-01-05",
        "2025-01-05\n",
        "2025-01-05 10:00:00",
        "1900-02-29",
        None,
    ]
    assert set(apply(functions.coerce_datetime, texts)) == {None}


def test_coerce_datetime_accepts_only_years_1678_to_2261(apply):
    dates = apply(
        functions.coerce_datetime, [f"{year:04d}-06-15" for year in range(10_000)]
    )
    assert [date for date in dates if date] == [
        datetime(year, 6, 15) for year in range(1678, 2262)
    ]


def test_coerce_datetime_with_multiple_formats_ignores_session_timezone(apply):
    formats = ["yyyy-MM-dd HH:mm:ss", "dd/MM/yyyy", "M.d.yyyy HH:mm"]
    texts = [
        "2018-11-04 00:30:00",
        "04/11/2018",
        "11.4.2018 00:30",
        "11x4x2018 00:30",
        "2018-11-04 24:00:00",
    ]
    dst_gap_time = datetime(2018, 11, 4, 0, 30)
    expected = [dst_gap_time, datetime(2018, 11, 4), dst_gap_time, None, None]
    assert (
        apply(lambda text: functions.coerce_datetime(text, formats), texts) == expected
    )


def test_coerce_datetime_rejects_incomplete_format(spark):
    with pytest.raises(ValueError, match="a year, a month and a day"):
        functions.coerce_datetime("value", ["yyyy-MM"])


def test_month_key_at_month_boundaries(apply):
    timestamps = [datetime(2024, 1, 31, 23, 59, 59, 999999), datetime(2024, 2, 1), None]
    assert apply(functions.month_key, timestamps, "timestamp_ntz") == [
        "2024-01",
        "2024-02",
        None,
    ]


def test_first_in_order_keeps_nulls_and_last_known_skips_them(spark):
    df = from_columns(
        spark, {"place": [3, 1, 2, 4], "a.b": [30, None, 20, None]}
    ).repartition(3)
    result_df = df.agg(
        functions.first_in_order("a.b", ["place"]),
        functions.last_known("a.b", ["place"]),
    )
    assert tuple(result_df.first()) == (None, 30)
