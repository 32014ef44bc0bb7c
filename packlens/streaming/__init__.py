"""Streaming jobs.

Each job reads the files added to ``source`` since its last run, updates the tables in its
``output_dir``, and returns the current table. If ``interval`` is set, it keeps running instead.
"""

from packlens.streaming.pack_use import stream_pack_data_use
from packlens.streaming.recharges import (
    stream_daily_pack_sales,
    stream_recharge_dedup,
    stream_recharge_state,
)
from packlens.streaming.usage import (
    stream_activity_spells,
    stream_cohort_weekly_data,
    stream_monthly_voice,
)

__all__ = [
    "stream_activity_spells",
    "stream_cohort_weekly_data",
    "stream_daily_pack_sales",
    "stream_monthly_voice",
    "stream_pack_data_use",
    "stream_recharge_dedup",
    "stream_recharge_state",
]
