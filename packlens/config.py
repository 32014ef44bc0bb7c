"""Business settings shared by all jobs: circles, price lists, KPI names and the study period."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

PriceLists = Mapping[str, Sequence[int]]

CIRCLES = ("KL", "MP")

# Plain talk-time denominations. Any other recharge value, including zero, is a bonus pack.
MP_PLAIN_DENOMINATIONS = (
    5,
    6,
    7,
    10,
    20,
    21,
    30,
    42,
    47,
    50,
    60,
    67,
    70,
    80,
    81,
    87,
    100,
    111,
    200,
    222,
    225,
    250,
    270,
    333,
    400,
    500,
    750,
    1000,
    2000,
    3000,
)
KL_MINING_PLAIN_DENOMINATIONS = (
    10,
    20,
    30,
    50,
    65,
    100,
    125,
    220,
    250,
    270,
    330,
    350,
    351,
    400,
    500,
    501,
    551,
    600,
    700,
    750,
    786,
    800,
    900,
    1000,
    1001,
    2000,
    3000,
    3500,
    4000,
    5000,
)
# KL denominations treated as packs in basket mining but as plain talk time in the KPI tables.
KL_DISPUTED_DENOMINATIONS = (60, 90, 110, 120, 130, 160)

PLAIN_DENOMINATIONS: PriceLists = {
    "KL": KL_MINING_PLAIN_DENOMINATIONS + KL_DISPUTED_DENOMINATIONS,
    "MP": MP_PLAIN_DENOMINATIONS,
}
MINING_PLAIN_DENOMINATIONS: PriceLists = {
    "KL": KL_MINING_PLAIN_DENOMINATIONS,
    "MP": MP_PLAIN_DENOMINATIONS,
}

# KL reports data volume in MB and MP in KB.
DATA_UNITS_PER_MB = {"KL": 1, "MP": 1000}

KEY_LENGTH = 10
# Sentinel key for records whose phone number is missing or too short.
SENTINEL_KEY = "0000000000"

# First day of week 0. Weekly series cover three weeks before and after that week.
WEEK_ANCHOR = date(2014, 11, 1)
WEEK_RADIUS = 3
# Study month for jobs that match on both year and month.
STUDY_MONTH = "2014-11"
# Delivery dates of the profile snapshots taken before and after the study month.
PRE_SNAPSHOT = date(2014, 11, 6)
POST_SNAPSHOT = date(2014, 12, 6)

MIN_AON = 120
MIN_SUPPORT = 0.01
MINING_PARTITIONS = 10
MIN_CONFIDENCE = 0.25
TOP_COMBOS = 200
OFFER_COUNT = 3
SEGMENT_COUNT = 8
SEED = 2014

SUBSCRIBER_KEY_COLUMNS = ["circle", "msisdn"]
VOICE_MEASURES = ["local_og", "std_og", "onnet_og", "isd_og", "total_og", "sms"]
USAGE_MEASURES = [*VOICE_MEASURES, "data"]
USAGE_MEASURES_MB = [*VOICE_MEASURES, "data_mb"]
RECHARGE_MEASURES = [
    "non_bonus_rchg_amt",
    "bonus_rchg_amt",
    "n_bonus_rchg_cnt",
    "bonus_rchg_cnt",
]
KPIS = [*USAGE_MEASURES, *RECHARGE_MEASURES, "net_arpu", "aon"]


@dataclass(frozen=True)
class Study:
    """Cohort criteria and period of a study.

    The cohort consists of subscribers with at least ``min_aon`` days on the network who bought a
    bonus pack in ``month``. If ``year`` is None, the month matches in any year, which retains
    records from switches whose clock is a year behind.
    """

    month: int = 11
    year: int | None = None
    min_aon: int = MIN_AON

    def __post_init__(self) -> None:
        if self.month not in range(1, 13):
            raise ValueError(
                f"unknown month {self.month!r}; expected a number from 1 to 12"
            )
        if self.year is not None and self.year not in range(1, 10_000):
            raise ValueError(f"unknown year {self.year!r}")


NOVEMBER_STUDY = Study()


def validate_circles(circles: Iterable[str]) -> tuple[str, ...]:
    """Return the distinct ``circles``, raising ValueError if there are none or any is unknown."""
    distinct_circles = tuple(dict.fromkeys(circles))
    if not distinct_circles or not set(distinct_circles) <= set(CIRCLES):
        raise ValueError(
            f"unknown circle in {distinct_circles!r}; expected one or more of {CIRCLES!r}"
        )
    return distinct_circles
