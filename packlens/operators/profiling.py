"""Field profiling and type inference for headerless records, based on a full scan of the values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packlens.functions.parsing import date_form, parse_date, to_number

COMMON_DATE_FORMATS = (
    "yyyy-MM-dd",
    "yyyy/MM/dd",
    "yyyyMMdd",
    "dd-MM-yyyy",
    "dd/MM/yyyy",
    "dd.MM.yyyy",
    "dd-MM-yy",
    "MM/dd/yyyy",
    "MM-dd-yy",
)
PHONE_PATTERN = r"\A *+\+?\d{10,15} *\z"
# Pre-filter that matches every supported date format and few other strings.
DATE_PATTERN = r"\A(\d[-/._\d]{4,8}\d)(?: |\z)"

COUNT_COLUMNS = ["lacking", "blanks", "filled", "numbers", "phone_numbers"]


def profile_fields(
    records: DataFrame,
    group_cols: Sequence[str],
    date_formats: Sequence[str] = COMMON_DATE_FORMATS,
) -> DataFrame:
    """Profile each ``position`` of the string array ``fields``, per group of records.

    Values are counted as ``lacking`` (null), ``blanks`` (empty) or ``filled``. ``numbers``,
    ``phone_numbers`` and ``dates`` count the filled values that parse as each type, using the
    best-matching format for dates. ``date_forms`` lists all formats tied for best, which exposes
    day/month ambiguity. ``kind`` is "lacking" if most values are null, "blank" if none is filled,
    the first of "date", "phone" and "number" to match most filled values, and otherwise "text".

    Values are pre-aggregated to counts before the shuffle, and date formats are tried only on the
    distinct date-like strings.
    """
    if not date_formats:
        raise ValueError("give at least one date form")
    text = F.col("text")
    number = F.col("number")
    date_text = F.col("day")
    values = records.select(
        *group_cols, F.posexplode("fields").alias("position", "text")
    ).withColumns(
        {"number": to_number(text), "day": F.regexp_extract(text, DATE_PATTERN, 1)}
    )
    predicates = (
        text.isNull(),
        text == "",
        text != "",
        number.isNotNull(),
        text.rlike(PHONE_PATTERN),
    )
    partial_stats = values.groupBy(*group_cols, "position", "day").agg(
        *(
            F.count_if(predicate).alias(name)
            for name, predicate in zip(COUNT_COLUMNS, predicates)
        ),
        F.min(number).alias("min_number"),
        F.max(number).alias("max_number"),
        F.max(F.length(text)).alias("max_length"),
    )

    def count_parsed_dates(fmt: str) -> Column:
        return F.sum(
            F.when(
                parse_date(date_text, date_form(fmt)).isNotNull(), F.col("filled")
            ).otherwise(0)
        )

    parse_counts = F.col("reads")
    max_count = F.array_max("reads")
    best_formats = F.filter(
        F.lit(list(date_formats)),
        lambda _, i: (parse_counts[i] == max_count) & (max_count > 0),
    )
    return (
        partial_stats.groupBy(*group_cols, "position")
        .agg(
            *(F.sum(name).alias(name) for name in COUNT_COLUMNS),
            F.min("min_number").alias("min_number"),
            *(F.max(name).alias(name) for name in ("max_number", "max_length")),
            F.array(*map(count_parsed_dates, date_formats)).alias("reads"),
        )
        .withColumns(
            {"dates": max_count, "date_forms": F.array_join(best_formats, ",")}
        )
        .withColumn("kind", _infer_field_type())
        .drop("reads")
    )


def pad_fields(fields: Column, length: int) -> Column:
    """Pad ``fields`` with nulls up to ``length``, so missing fields are counted as ``lacking``."""
    existing_fields = F.coalesce(fields, F.array())
    return F.concat(
        existing_fields,
        F.array_repeat(F.lit(None).cast("string"), length - F.size(existing_fields)),
    )


def _infer_field_type() -> Column:
    filled = F.col("filled")
    field_type = F.when(F.col("lacking") > F.col("blanks") + filled, "lacking").when(
        filled == 0, "blank"
    )
    for type_name, count_col in {
        "date": "dates",
        "phone": "phone_numbers",
        "number": "numbers",
    }.items():
        field_type = field_type.when(2 * F.col(count_col) > filled, type_name)
    return field_type.otherwise("text")
