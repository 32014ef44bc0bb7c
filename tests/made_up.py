"""Small test feeds with data quality issues. All numbers and malformed text are synthetic."""

import random
from datetime import timedelta

from packlens.functions.periods import month_start

PLAIN_DENOMINATIONS = [10, 20, 50, 100, 60, 110, 47]
PACK_DENOMINATIONS = [14, 25, 29, 49, 149, 0, -25]
EDGE_CASE_NUMBERS = [
    None,
    "",
    " ",
    "N/A",
    "NaN",
    "Infinity",
    "1O",
    "４９",
    "1d",
    "0x1p3",
    "\t5",
    "1e9",
    "1 2",
    "-",
    "14.",
    ".5",
    " -3 ",
    "+7",
    "1.4E+01",
    "-0",
    "1.005",
    "-2.675",
]
EDGE_CASE_DATES = [
    None,
    "",
    "NULL",
    "2014-11-31",
    "11-31-14",
    "20141131",
    "2014-11-5",
    "11-5-14",
    "2013-11-09",
    "11-09-13",
    "20131109",
    "2014-11-05T10:00",
    " 2014-11-05",
    "11/05/14",
    "2014-011-05",
    "2014-11",
    "0000-11-05",
    "20141105 10:00",
    "11-05-14 10:00",
]
EDGE_CASE_PHONES = [None, "", "12345", "masqué…", "9" * 300]
# Keys that lossy serialization would alter, plus the sentinel value used as a subscriber key.
EDGE_CASE_KEYS = [
    '55"5000001',
    " 55500002 ",
    "#555000003",
    "५५५0000004",
    "😀555000005",
    "0000000000",
]
EDGE_CASE_LINES = [
    None,
    "",
    "END OF FILE",
    "NUMBER,SOLD_AT,VALUE",
    "a;b;c;d",
    ",,,",
    "||||||||",
    '"',
]


def generate_synthetic_tables(num_subscribers=210, seed=7, first_month="2014-10"):
    """Generate rows for all eight tables, with one hot key (a gateway number) per circle.

    Each cohort must have over 100 members. Otherwise a single basket reaches 1% support, and every
    subset of the gateway's dozens of numbered purchases is a frequent pattern.
    """
    rng = random.Random(seed)
    tables = {}

    def add_row(table, **row):
        rows = tables.setdefault(table, [])
        for _ in range(2 if rng.random() < 0.03 else 1):
            if "line" in row:
                row = {
                    **row,
                    "line_id": 3 * len(rows),
                    "line": maybe_corrupt(row["line"], EDGE_CASE_LINES),
                }
            rows.append(row)

    def maybe_corrupt(value, edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.04 else value

    def random_number(scale):
        return maybe_corrupt(
            str(round(rng.expovariate(1 / scale), rng.choice([0, 1, 3]))),
            EDGE_CASE_NUMBERS,
        )

    def make_raw_msisdn(key):
        return maybe_corrupt(rng.choice(["", "0", "+999"]) + key, EDGE_CASE_PHONES)

    def make_line(separator, *fields):
        return separator.join(
            field or "" for field in fields + rng.choice([(), (), ("extra", "")])
        )

    def make_date(month_offset, day):
        return month_start(first_month, month_offset).replace(day=day)

    def generate_event_dates(count, date_format):
        for _ in range(count):
            event_date = month_start(first_month) + timedelta(rng.randrange(92))
            delay = timedelta(rng.choice([1, 1, 1, 2, 20]))
            yield maybe_corrupt(
                event_date.strftime(date_format), EDGE_CASE_DATES
            ), event_date + delay

    for circle in ("KL", "MP", "XX"):
        count = 3 if circle == "XX" else num_subscribers
        for index, key in enumerate(
            [f"0555{n:06d}" for n in range(count)] + EDGE_CASE_KEYS
        ):
            activity = 40 if index == 0 else rng.choice([1, 1, 2])
            denominations = rng.sample(
                PACK_DENOMINATIONS, rng.randint(1, 3)
            ) + rng.sample(PLAIN_DENOMINATIONS, 2)
            for _ in range(rng.choice([0, 2, 3, *[1] * 12]) if index else 9):
                aon = maybe_corrupt(
                    str(rng.choice([119.9, 120, *rng.sample(range(2000), 8)])),
                    EDGE_CASE_NUMBERS,
                )
                net_arpu = rng.choice(
                    [
                        "0",
                        f"-{random_number(30)}",
                        random_number(200),
                        random_number(200),
                    ]
                )
                master_key = maybe_corrupt(key, [None, "", f"999{key}"])
                add_row(
                    "subscriber_master",
                    circle=circle,
                    msisdn=master_key,
                    net_arpu=net_arpu,
                    aon=aon,
                )
            for event_date, file_date in generate_event_dates(
                8 * activity, "%Y-%m-%d %H:%M:%S"
            ):
                amount = maybe_corrupt(
                    f"{rng.choice(denominations)}{rng.choice(['', '.0', '.9'])}",
                    EDGE_CASE_NUMBERS,
                )
                channel = () if circle == "KL" else ("WEB",)
                line = make_line(
                    ",", make_raw_msisdn(key), *channel, event_date, amount
                )
                add_row("recharge_lines", circle=circle, file_date=file_date, line=line)
            scales = {
                f"f{position}": rng.choice([1, 10, 100]) for position in range(2, 24)
            }
            for event_date, file_date in generate_event_dates(6 * activity, "%m-%d-%y"):
                fields = {name: random_number(scale) for name, scale in scales.items()}
                fields |= {"raw_msisdn": make_raw_msisdn(key), "event_date": event_date}
                add_row("voice_records", circle=circle, file_date=file_date, **fields)
            for event_date, file_date in generate_event_dates(
                5 * activity, "%Y%m%d" if circle == "KL" else "%Y-%m-%d"
            ):
                values = (
                    (event_date, random_number(50))
                    if circle == "KL"
                    else ("3G", event_date, random_number(50_000))
                )
                fields = dict(
                    zip(
                        ("raw_msisdn", "f1", "f2", "f3"),
                        (make_raw_msisdn(key), *values),
                    )
                )
                add_row("data_records", circle=circle, file_date=file_date, **fields)
            if circle == "MP":
                for event_date, file_date in generate_event_dates(
                    5 * activity, "%Y-%m-%d %H:%M"
                ):
                    fields = {
                        "raw_msisdn": make_raw_msisdn(key),
                        "event_date": event_date,
                        "decrement": random_number(9),
                    }
                    add_row("decrement_records", file_date=file_date, **fields)
                for month_offset in rng.choices([0, 1, 1, 2, 2], k=4):
                    measures = (
                        random_number(90),
                        random_number(9),
                        "x",
                        "y",
                        "z",
                        random_number(30),
                    )
                    line = make_line("|", "U", "Z", make_raw_msisdn(key), *measures)
                    add_row(
                        "profile_lines", file_date=make_date(month_offset, 6), line=line
                    )
            if circle == "KL":
                for month_offset in rng.choices([0, 1, 2], k=rng.randrange(5)):
                    line = make_line(
                        "|",
                        maybe_corrupt(key, EDGE_CASE_PHONES),
                        random_number(200),
                        random_number(90),
                        random_number(900),
                    )
                    add_row(
                        "arpu_lines", file_date=make_date(month_offset, 5), line=line
                    )
    for key in [f"0555{n:06d}" for n in range(num_subscribers + 5)] + EDGE_CASE_KEYS:
        for month_offset in rng.choices([0, 1, 2, 3], k=rng.randrange(6)):
            net_arpu = f"{rng.choice('+-')}{random_number(90)}"
            line = make_line(
                ",", maybe_corrupt(key, EDGE_CASE_PHONES), net_arpu, random_number(900)
            )
            add_row(
                "mp_revenue_lines",
                file_date=make_date(month_offset, rng.choice([5, 5, 28])),
                line=line,
            )
    return tables
