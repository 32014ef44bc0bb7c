"""Layout definitions for the raw feeds: fields, field types and per-circle field positions."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column

from packlens.config import VOICE_MEASURES
from packlens.functions import parsing
from packlens.functions.fields import FieldSelection
from packlens.functions.parsing import DateFormat, CustomDateFormat


@dataclass(frozen=True)
class FieldType:
    """A field parser and the rejection reason used when it fails; a reason of None allows nulls."""

    parse: Callable[[Column], Column]
    rejection: str | None = None


PHONE_NUMBER = FieldType(parsing.to_msisdn)
KEY = FieldType(parsing.to_key, "blank_key")
TEXT = FieldType(parsing.to_text)
NUMBER = FieldType(parsing.to_number, "bad_number")
OPTIONAL_NUMBER = FieldType(parsing.to_number)
COUNTER = FieldType(parsing.to_counter, "bad_number")
DENOMINATION = FieldType(parsing.to_denomination, "bad_number")
DAYS = FieldType(parsing.to_days, "bad_number")


@dataclass(frozen=True)
class Layout:
    """The zero-based field positions and ``event_date`` format for one circle.

    A line must contain every position and at least ``min_fields`` fields; extra fields are allowed.
    ``separator`` overrides the feed's separator when set.
    """

    positions: Mapping[str, int]
    date_form: DateFormat | CustomDateFormat | None = None
    separator: str | None = None
    min_fields: int = 1


@dataclass(frozen=True, eq=False)
class Feed:
    """A raw feed and its landing table.

    ``fields`` excludes the date. The landing table stores either raw lines or, if
    ``split_columns`` lists the column names in position order, one column per field.
    """

    name: str
    table: str
    landing_columns: str
    separator: str
    fields: Mapping[str, FieldType]
    layouts: Mapping[str, Layout]
    split_columns: tuple[str, ...] = ()

    @property
    def table_schema(self) -> str:
        """The DDL schema of the landing table."""
        text_columns = [f"{name} string" for name in self.split_columns or ("line",)]
        return ", ".join([self.landing_columns, *text_columns])

    @property
    def is_dated(self) -> bool:
        """Whether records include an event date."""
        return any(layout.date_form for layout in self.layouts.values())

    @property
    def field_names(self) -> list[str]:
        """The names of all parsed fields, including the event date if there is one."""
        return ["event_date", *self.fields] if self.is_dated else list(self.fields)

    def choice(self, circle: str) -> FieldSelection:
        """Return the separator, minimum field count and field positions for a circle."""
        layout = self.layouts[circle]
        separator = self.separator if layout.separator is None else layout.separator
        return FieldSelection(
            separator, layout.min_fields, tuple(layout.positions.values())
        )

    def column_at(self, position: int) -> str:
        """Return the column name for a field position in a pre-split landing table."""
        if position >= len(self.split_columns):
            raise ValueError(
                f"{self.table} has no column for the field at position {position}"
            )
        return self.split_columns[position]


RECHARGE = Feed(
    name="recharge",
    table="recharge_lines",
    landing_columns="line_id bigint, circle string, file_date date",
    separator=",",
    fields={"msisdn": PHONE_NUMBER, "denomination": DENOMINATION},
    layouts={
        "KL": Layout(
            {"msisdn": 0, "event_date": 1, "denomination": 2}, DateFormat.YEAR_FIRST
        ),
        "MP": Layout(
            {"msisdn": 0, "event_date": 2, "denomination": 3}, DateFormat.YEAR_FIRST
        ),
    },
)

# Positions of the outgoing voice and SMS counters in each circle's records.
KL_COUNTERS = {
    "local_og": 13,
    "std_og": 3,
    "onnet_og": 5,
    "isd_og": 9,
    "total_og": 6,
    "sms": 2,
}
MP_COUNTERS = {
    "local_og": 23,
    "std_og": 4,
    "onnet_og": 3,
    "isd_og": 19,
    "total_og": 13,
    "sms": 2,
}

VOICE = Feed(
    name="voice",
    table="voice_records",
    landing_columns="circle string, file_date date",
    separator=",",
    fields={"msisdn": PHONE_NUMBER, **dict.fromkeys(VOICE_MEASURES, COUNTER)},
    layouts={
        "KL": Layout(
            {"msisdn": 0, "event_date": 1, **KL_COUNTERS}, DateFormat.MONTH_FIRST
        ),
        "MP": Layout(
            {"msisdn": 0, "event_date": 1, **MP_COUNTERS}, DateFormat.MONTH_FIRST
        ),
    },
    split_columns=(
        "raw_msisdn",
        "event_date",
        *(f"f{position}" for position in range(2, 24)),
    ),
)

DATA = Feed(
    name="data",
    table="data_records",
    landing_columns="circle string, file_date date",
    separator=",",
    fields={"msisdn": PHONE_NUMBER, "data": COUNTER},
    layouts={
        "KL": Layout({"msisdn": 0, "event_date": 1, "data": 2}, DateFormat.COMPACT),
        "MP": Layout({"msisdn": 0, "event_date": 2, "data": 3}, DateFormat.YEAR_FIRST),
    },
    split_columns=("raw_msisdn", "f1", "f2", "f3"),
)

DECREMENT = Feed(
    name="decrement",
    table="decrement_records",
    landing_columns="file_date date",
    separator=",",
    fields={"msisdn": PHONE_NUMBER, "decrement": COUNTER},
    layouts={
        "MP": Layout(
            {"msisdn": 0, "event_date": 1, "decrement": 2}, DateFormat.YEAR_FIRST
        )
    },
    split_columns=("raw_msisdn", "event_date", "decrement"),
)

MASTER = Feed(
    name="master",
    table="subscriber_master",
    landing_columns="circle string",
    separator=",",
    fields={"msisdn": KEY, "net_arpu": OPTIONAL_NUMBER, "aon": DAYS},
    layouts=dict.fromkeys(("KL", "MP"), Layout({"msisdn": 0, "net_arpu": 1, "aon": 2})),
    split_columns=("msisdn", "net_arpu", "aon"),
)

PROFILE_MEASURES = ["field_3", "field_4", "field_8"]

PROFILE = Feed(
    name="profile",
    table="profile_lines",
    landing_columns="line_id bigint, file_date date",
    separator="|",
    fields={"msisdn": PHONE_NUMBER, **dict.fromkeys(PROFILE_MEASURES, TEXT)},
    layouts={"MP": Layout({"msisdn": 2, "field_3": 3, "field_4": 4, "field_8": 8})},
)

ARPU = Feed(
    name="arpu",
    table="arpu_lines",
    landing_columns="line_id bigint, file_date date",
    separator="|",
    fields={"msisdn": KEY, "gross_arpu": NUMBER, "net_arpu": NUMBER, "aon": DAYS},
    layouts={"KL": Layout({"msisdn": 0, "gross_arpu": 1, "net_arpu": 2, "aon": 3})},
)

REVENUE = Feed(
    name="revenue",
    table="mp_revenue_lines",
    landing_columns="line_id bigint, file_date date",
    separator=",",
    fields={"msisdn": KEY, "net_arpu": NUMBER, "aon": DAYS},
    layouts={"MP": Layout({"msisdn": 0, "net_arpu": 1, "aon": 2})},
)

EVENT_FEEDS = (RECHARGE, VOICE, DATA, DECREMENT)
FEEDS = (*EVENT_FEEDS, MASTER, PROFILE, ARPU, REVENUE)
