"""Per-run layout overrides for source systems whose files differ from the standard layouts.

Settings are JSON-compatible mappings, keyed by feed and then by circle, that list only the values
to override::

    {"recharge": {"KL": {"separator": "|", "date_form": "dd/MM/yyyy", "min_fields": 6,
                         "positions": {"msisdn": 3, "event_date": 0, "denomination": 4}}},
     "voice": {"MP": {"positions": {"total_og": 2, "sms": 3, "roaming_og": 9}}}}

In the voice feed, every position other than ``msisdn`` and ``event_date`` is a counter. Any number
of counters may be listed with custom names; they replace that circle's six standard counters.
"""

import re
from collections.abc import Iterable, Mapping
from dataclasses import fields, replace
from typing import Any

from packlens.config import KPIS, SUBSCRIBER_KEY_COLUMNS, VOICE_MEASURES
from packlens.functions.parsing import date_form
from packlens.sources.layouts import COUNTER, FEEDS, VOICE, Feed, Layout

LayoutSettings = Mapping[str, Mapping[str, Mapping[str, Any]]]

EVENT_FIELDS = ("msisdn", "event_date")
COUNTER_NAME_PATTERN = re.compile(r"(?!raw_|is_)[a-z][a-z0-9_]*")
# Columns that share a table with the counters, so reusing their names would cause a collision.
RESERVED_NAMES = {
    *SUBSCRIBER_KEY_COLUMNS,
    *KPIS,
    "rchg_p",
    "items",
    "line_id",
    "file_date",
    "event_month",
    "batch",
    "record",
    "status",
} - set(VOICE_MEASURES)


def build_custom_feeds(settings: LayoutSettings) -> dict[Feed, Feed]:
    """Map each standard feed named in ``settings`` to a copy with its overrides applied."""
    standard_feeds = {feed.name: feed for feed in FEEDS}
    _reject_unknown("feeds", settings, standard_feeds)
    return {
        standard_feeds[name]: _customise_feed(standard_feeds[name], overrides)
        for name, overrides in settings.items()
    }


def get_declared_counters(voice_feed: Feed, circles: Iterable[str]) -> list[str]:
    """Return the distinct counters declared by ``circles``, in order of first appearance."""
    names = dict.fromkeys(
        name for circle in circles for name in voice_feed.layouts[circle].positions
    )
    return [name for name in names if name not in EVENT_FIELDS]


def _customise_feed(
    feed: Feed, settings_by_circle: Mapping[str, Mapping[str, Any]]
) -> Feed:
    _reject_unknown(
        f"circles of the {feed.name} feed", settings_by_circle, feed.layouts
    )
    custom_layouts = {
        circle: _build_layout(feed, circle, settings)
        for circle, settings in settings_by_circle.items()
    }
    custom_feed = replace(feed, layouts={**feed.layouts, **custom_layouts})
    if feed is not VOICE:
        return custom_feed
    counters = dict.fromkeys(
        get_declared_counters(custom_feed, custom_feed.layouts), COUNTER
    )
    return replace(custom_feed, fields={**feed.fields, **counters})


def _build_layout(feed: Feed, circle: str, settings: Mapping[str, Any]) -> Layout:
    _reject_unknown(
        "layout settings", settings, [field.name for field in fields(Layout)]
    )
    standard_layout = feed.layouts[circle]
    custom_positions = settings.get("positions", {})
    inherited_positions = standard_layout.positions
    if feed is not VOICE:
        _reject_unknown(
            f"fields of the {feed.name} feed", custom_positions, feed.field_names
        )
    elif counters := custom_positions.keys() - EVENT_FIELDS:
        if invalid_names := counters - set(
            filter(COUNTER_NAME_PATTERN.fullmatch, counters - RESERVED_NAMES)
        ):
            raise ValueError(f"{sorted(invalid_names)} cannot name voice counters")
        inherited_positions = {name: inherited_positions[name] for name in EVENT_FIELDS}
    if not all(
        isinstance(position, int) and position >= 0
        for position in custom_positions.values()
    ):
        raise ValueError(
            f"positions are whole numbers from 0, unlike some of {dict(custom_positions)}"
        )

    overrides = {**settings, "positions": {**inherited_positions, **custom_positions}}
    if "date_form" in settings:
        if not feed.is_dated:
            raise ValueError(f"the {feed.name} feed has no date")
        overrides["date_form"] = date_form(settings["date_form"])
    return replace(standard_layout, **overrides)


def _reject_unknown(kind: str, names: Iterable[str], allowed: Iterable[str]) -> None:
    if unknown := sorted(set(names) - set(allowed)):
        raise ValueError(f"unknown {kind} {unknown}; there are {list(allowed)}")
