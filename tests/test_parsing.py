"""Test parsing of numbers, dates, keys and fields. All malformed input is synthetic."""

import re
from datetime import date
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from packlens.config import SENTINEL_KEY, Study, validate_circles
from packlens.functions import parsing
from packlens.functions.parsing import DateFormat
from packlens.functions.periods import shift_month, week_number
from packlens.operators.cleaning import clean_feed, normalize_keys
from packlens.session import create_local_dataframe
from packlens.sources.layouts import DATA, EVENT_FEEDS

few_examples = settings(max_examples=10, deadline=None, database=None)


def read(spark, parser, texts):
    df = create_local_dataframe(spark, [(text,) for text in texts], "text string")
    return [value for (value,) in df.select(parser(F.col("text"))).collect()]


def test_to_number_parses_decimal_strings(spark):
    numbers = {
        "14.": 14,
        ".5": 0.5,
        " -3 ": -3,
        "+7": 7,
        "1.4E+01": 14,
        "999999999": 999999999,
    }
    assert read(spark, parsing.to_number, numbers) == list(numbers.values())


def test_to_number_returns_null_for_invalid_input(spark):
    invalid = [
        None,
        "",
        " ",
        ".",
        "NaN",
        "Infinity",
        "1d",
        "0x1p3",
        "４９",
        "\t5",
        "5\n",
    ]
    invalid += ["1e9", "-1000000000", "1e400"]
    assert read(spark, parsing.to_number, invalid) == [None] * len(invalid)


@few_examples
@given(st.lists(st.text("019.+-eE d\n", max_size=6), min_size=50, max_size=200))
def test_to_number_matches_python_float(spark, texts):
    def parse_reference(text):
        is_decimal = re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text)
        return float(text) if is_decimal and abs(float(text)) < 1e9 else None

    assert read(spark, parsing.to_number, texts) == [
        parse_reference(text) for text in texts
    ]


def test_to_counter_returns_zero_for_empty_and_null_for_whitespace(spark):
    assert read(spark, parsing.to_counter, [None, "", " ", "2.5"]) == [0, 0, None, 2.5]


def test_denominations_are_truncated_toward_zero(spark):
    assert read(spark, parsing.to_denomination, ["14.9", "-0.9", "-25.5"]) == [
        14,
        0,
        -25,
    ]


@pytest.mark.parametrize(
    "form, good, bad",
    [
        (
            DateFormat.YEAR_FIRST,
            ["2014-02-05", "2014-2-5", "2014-02-05 25:99", "2014-02-05 "],
            [
                "2014-02-30",
                "2014-02",
                "2014-002-05",
                " 2014-02-05",
                "2014-02-05T1",
                "0000-02-05",
            ],
        ),
        (
            DateFormat.MONTH_FIRST,
            ["02-05-14", "2-5-14", "02-05-14 10-00"],
            ["02-29-14", "13-05-14", "02-05-2014", "02/05/14", "2014-02-05"],
        ),
        (
            DateFormat.COMPACT,
            ["20140205", "20140205 10:00"],
            ["20140230", "2014025", "201402051", "2014-02-05"],
        ),
    ],
)
def test_parse_date_accepts_only_valid_dates_in_declared_format(spark, form, good, bad):
    dates = read(
        spark, lambda text: parsing.parse_date(text, form), [*good, *bad, "", None]
    )
    assert dates == [date(2014, 2, 5)] * len(good) + [None] * (len(bad) + 2)


@pytest.mark.parametrize("feed", EVENT_FEEDS, ids=lambda feed: feed.name)
def test_month_prefilter_keeps_all_matching_records(spark, feed):
    date_templates = {
        DateFormat.YEAR_FIRST: ["2014-{}-5", "2014-{:02d}-05 10:00"],
        DateFormat.MONTH_FIRST: ["{}-5-14", "{:02d}-05-14"],
        DateFormat.COMPACT: ["2014{:02d}05", "2011{:02d}11 10:00"],
    }
    rows = []
    for (circle, layout), month in product(feed.layouts.items(), range(1, 13)):
        for template in date_templates[layout.date_form]:
            fields = ["1"] * 24
            fields[layout.positions["event_date"]] = template.format(month)
            rows.append((circle, ",".join(fields), *fields[: len(feed.split_columns)]))
    schema = ", ".join(
        f"{name} string" for name in ("circle", "line", *feed.split_columns)
    )
    raw_df = create_local_dataframe(spark, rows, schema)
    for df in [
        raw_df.select("circle", "line"),
        *([raw_df.drop("line")] if feed.split_columns else []),
    ]:
        months = sorted(
            row.event_date.month for row in clean_feed(df, feed, [1, 12]).collect()
        )
        assert months == sorted([1, 1, 12, 12] * len(feed.layouts))


@few_examples
@given(st.lists(st.none() | st.text("09+ é😀", max_size=14), min_size=1, max_size=100))
def test_normalize_keys_keeps_last_ten_characters_and_is_idempotent(spark, phones):
    df = create_local_dataframe(spark, [(phone,) for phone in phones], "msisdn string")
    expected = [
        (phone[-10:] if phone and len(phone) >= 10 else SENTINEL_KEY,)
        for phone in phones
    ]
    assert normalize_keys(df).collect() == expected
    assert normalize_keys(normalize_keys(df)).collect() == expected


def test_fields_are_split_at_every_separator(spark):
    lines = [None, "", '"a|b"||']
    assert read(spark, lambda line: parsing.split_fields(line, "|"), lines) == [
        None,
        [""],
        ['"a', 'b"', "", ""],
    ]


def test_clean_feed_zero_fills_empty_counters_and_drops_invalid_rows(spark):
    lines = [("KL", "0555000001,20141101,,x"), ("KL", "0555000002,20141101,?,1")]
    raw_df = create_local_dataframe(spark, lines, "circle string, line string")
    assert clean_feed(raw_df, DATA).select("msisdn", "data").collect() == [
        ("0555000001", 0.0)
    ]


def test_week_number_rounds_down(spark):
    days = [
        date(2014, 10, 24),
        date(2014, 10, 31),
        date(2014, 11, 1),
        date(2014, 11, 8),
    ]
    df = create_local_dataframe(spark, [(day,) for day in days], "event_date date")
    assert df.select(week_number(date(2014, 11, 1))).collect() == [
        (-2,),
        (-1,),
        (0,),
        (1,),
    ]


def test_shift_month_crosses_year_boundaries():
    assert [shift_month("2014-12", offset) for offset in (-12, 1)] == [
        "2013-12",
        "2015-01",
    ]


def test_rejects_unknown_months_and_circles():
    with pytest.raises(ValueError, match="unknown month"):
        Study(month=13)
    with pytest.raises(ValueError, match="unknown circle"):
        validate_circles(["KL", "kl"])
