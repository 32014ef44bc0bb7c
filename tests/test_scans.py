"""Tests for validated scans of delimited files with no feed definition. All data is synthetic."""

from datetime import date
from itertools import product

import pytest

from packlens import plans
from packlens.cli import main
from packlens.functions.fields import FieldSelection

# An empty line, then lines with fewer than, exactly and more than the minimum of three fields.
LINES = ["", "a|b", ' a|"b|', "a|b|c|d||"]


@pytest.fixture
def pattern(tmp_path):
    (tmp_path / "export_1.dat").write_text("\n".join(LINES))
    (tmp_path / "export_2.dat").write_text(LINES[-1] + "\r\n")
    (tmp_path / "other.dat").write_text("x|y|z")
    return f"{tmp_path}/export_*"


@pytest.mark.parametrize(
    "options, exact, longer",
    [
        ({}, [" a", '"b', ""], ["a", "b", "c", "d", "", ""]),
        ({"first": 1}, [" a"], ["a"]),
        ({"first": 3}, [" a", '"b', ""], ["a", "b", "c"]),
        ({"first": 4}, None, ["a", "b", "c", "d"]),
        ({"positions": [2, 0, 2]}, ["", " a", ""], ["c", "a", "c"]),
        ({"positions": [5, 1]}, None, ["", "b"]),
    ],
)
def test_drops_short_lines_and_keeps_longer_lines(
    spark, pattern, options, exact, longer
):
    df = plans.delimited_file_fields(
        spark, pattern, separator="|", min_fields=3, **options
    )
    assert sorted(df.collect()) == [(3, exact)] * bool(exact) + [(6, longer)] * 2


@pytest.mark.parametrize("separator", [".", "\\", "¦", "..", ""])
def test_splits_on_literal_separator_of_any_length(spark, tmp_path, separator):
    lines = [
        "".join(chars)
        for length in range(6)
        for chars in product("é.¦\\", repeat=length)
    ]
    (tmp_path / "lines").write_text("\n".join(lines), encoding="utf-8")
    expected = [line.split(separator) if separator else [line] for line in lines]
    rows = plans.delimited_file_fields(spark, tmp_path, separator=separator).collect()
    assert sorted(rows) == sorted((len(fields), fields) for fields in expected)


def test_keep_short_retains_and_flags_short_lines(spark, pattern):
    df = plans.delimited_file_fields(
        spark, pattern, separator="|", first=3, keep_short=True
    )
    assert sorted(df.collect())[:3] == [
        (1, ["", None, None], False),
        (2, ["a", "b", None], False),
        (3, [" a", '"b', ""], True),
    ]


def test_cli_casts_selected_fields_to_schema(spark, tmp_path):
    (tmp_path / "lines").write_text("007;x;2014-11-05;1.5\n008;x;soon;junk;more\n009")
    options = ["--separator", ";", "--positions", "0", "3", "2", "--keep-short"]
    options += [
        "--columns",
        "key string, amount double, day date",
        "--result",
        f"{tmp_path}/out",
    ]
    main(["delimited_file_fields", f"{tmp_path}/lines", *options])
    assert sorted(spark.read.parquet(f"{tmp_path}/out").collect()) == [
        ("007", 1.5, date(2014, 11, 5), 4, True),
        ("008", None, None, 5, True),
        ("009", None, None, 1, False),
    ]


def test_drops_lines_with_fewer_fields_than_schema(spark, pattern):
    schema = "a string, b string, c string"
    df = plans.delimited_file_fields(spark, pattern, separator="|", columns=schema)
    assert sorted(df.collect()) == [(" a", '"b', "", 3), *[("a", "b", "c", 6)] * 2]


@pytest.mark.parametrize("options", [{"first": 1}, {"positions": [0, 1, 2]}])
def test_rejects_schema_not_matching_selected_fields(spark, pattern, options):
    with pytest.raises(ValueError, match="do not fit"):
        plans.delimited_file_fields(
            spark, pattern, columns="a string, b int", **options
        )


@pytest.mark.parametrize("keep", [0, -1, [], [1, -1]])
def test_rejects_empty_or_negative_field_selection(keep):
    with pytest.raises(ValueError, match="cannot keep"):
        FieldSelection(keep=keep)


def test_first_and_positions_are_mutually_exclusive(spark, pattern):
    with pytest.raises(ValueError, match="either"):
        plans.delimited_file_fields(spark, pattern, first=2, positions=[0])
