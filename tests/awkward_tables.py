"""Small, seeded input tables dominated by edge cases. All values, including malformed ones, are synthetic."""

import random
from datetime import date, timedelta

from feedgauge.operators.report import COUNTERS
from tests.support import make_action, parse_utc, message, write_tables

USER_IDS = [None, -(2**63), -7, 0, 2**63 - 1, *range(1, 90)]
SOURCES = ["ads"] * 6 + ["organic"] * 6 + [None, "Ads", "unknown", "", "all"]
OS_VALUES = ["iOS"] * 6 + ["Android"] * 6 + [None, "unknown", "iOS ", "ОС/a=b"]
ACTIONS = ["view"] * 9 + ["like"] * 4 + [None, "View", "share"]
# Dates, times and load delays on the boundaries of the jobs' default periods.
BUSY_DAYS = [
    "06-01",
    "06-21",
    "06-27",
    "06-28",
    "07-04",
    "07-15",
    "07-29",
    "08-04",
    "08-05",
    "08-10",
    "08-13",
]
EDGE_TIMES = [
    "00:00:00",
    "22:14:59",
    "22:15:00",
    "22:30:00",
    "22:59:59",
    "23:00:00",
    "23:59:59",
]
LOAD_DELAYS = [
    timedelta(minutes=minutes)
    for minutes in [1] * 12 + [-180, 60, 61, 75, 76, 47 * 60, 48 * 60, 5 * 24 * 60]
]
NUMBER_STRINGS = [
    "1",
    "-5",
    "007",
    "-0",
    "",
    "\\N",
    "+1",
    " 1",
    "1.0",
    "1.",
    "1e3",
    "٣",
    "2147483648",
    "9223372036854775808",
]
TIMESTAMP_STRINGS = [
    *[
        "2024-02-29 23:59:59",
        "2023-02-29 10:00:00",
        "2024-06-01 24:00:00",
        "2024-06-01 10:00:60",
        "2024-06-01",
    ],
    *[
        "2024-6-1 10:00:00",
        "2024-06-01T10:00:00",
        "0000-01-01 00:00:00",
        "1500-03-01 00:00:00",
        "\\N",
        "",
    ],
]


def _random_attributes(rng):
    if rng.random() < 0.3:
        event_time = parse_utc(f"2024-{rng.choice(BUSY_DAYS)} {rng.choice(EDGE_TIMES)}")
    else:
        event_time = parse_utc("2024-05-28") + timedelta(
            seconds=rng.randrange(86 * 86_400)
        )
    return {
        "user_id": 1 if rng.random() < 1 / 3 else rng.choice(USER_IDS),
        "time": event_time if rng.random() > 0.02 else None,
        "os": rng.choice(OS_VALUES),
        "gender": rng.choice([0, 0, 1, 1, None]),
        "age": rng.choice([20, 20, 35, -1, 999, None]),
        "loaded_at": event_time + rng.choice(LOAD_DELAYS),
    }


def _with_duplicates(rng, rows):
    duplicates = rng.sample(rows, len(rows) // 10)
    return (
        rows
        + duplicates[::2]
        + [
            {**row, "loaded_at": row["loaded_at"] + timedelta(hours=3)}
            for row in duplicates[1::2]
        ]
    )


def _make_feed(rng):
    rows = [
        make_action(
            kind=rng.choice(ACTIONS),
            post_id=rng.choice([None, *range(8)]),
            source=rng.choice(SOURCES),
            exp_group=rng.choice([None, 0, 1, 1, 2, 2, 3, 3, 4]),
            **_random_attributes(rng),
        )
        for _ in range(3_000)
    ]
    rows = _with_duplicates(rng, rows) + [{"loaded_at": parse_utc("2024-07-01")}]
    # All users in groups 5 and 6 have the same CTR, group 7 has no views, and group 8 has a single user.
    for user_id in range(100, 110):
        for day in range(1, 2 + user_id % 3):
            kinds = ["like", "view", "view", "view"]
            rows += [
                make_action(user_id, f"2024-07-0{day}", kind, exp_group=5 + user_id % 2)
                for kind in kinds
            ]
        rows.append(make_action(user_id, "2024-07-01", "like", exp_group=7))
    return rows + [make_action(100, "2024-07-01", exp_group=8)]


def _make_export_body(rng, columns):
    def generate_field(column):
        defaults = {
            "time": "2024-06-02 10:00:00",
            "event_date": "2024-06-02",
            "os": '"iOS',
            "latency": "0.25",
        }
        edge_cases = (
            TIMESTAMP_STRINGS if column in ("time", "event_date") else NUMBER_STRINGS
        )
        return (
            rng.choice(edge_cases)
            if rng.random() < 0.12
            else defaults.get(column, str(rng.randrange(5)))
        )

    columns = rng.sample(columns, len(columns))[rng.randrange(2) :] + rng.choice(
        [[], ["event_date", "latency"], ["age"]]
    )
    lines = ["\t".join(columns)]
    for _ in range(rng.randrange(12)):
        line = "\t".join(map(generate_field, columns))
        lines.append(
            rng.choice(
                [line] * 10
                + ["", lines[0], lines[-1], line + "\t", line[:-4], line + "\r"]
            )
        )
    return rng.choice(["\n", "\r\n"]).join(lines) + rng.choice(["", "\n", "\r\n", "\r"])


def _make_exports(rng):
    columns_by_log = {
        "feed": [
            "user_id",
            "post_id",
            "action",
            "time",
            "source",
            "exp_group",
            "os",
            "gender",
            "age",
        ],
        "messages": ["user_id", "receiver_id", "time", "os", "gender", "age"],
    }
    bodies = [
        (log_name, body)
        for log_name in columns_by_log
        for body in [
            None,
            "",
            "\n",
            "timed out",
            "\nuser_id\ttime",
            *(_make_export_body(rng, columns_by_log[log_name]) for _ in range(60)),
        ]
    ]
    return [
        {
            "export_id": export_id,
            "log_name": log_name,
            "exported_at": parse_utc(f"2024-06-0{1 + export_id % 3}"),
            "body": body,
        }
        for export_id, (log_name, body) in enumerate(
            [*bodies, ("other", "user_id\ttime\n1\t2024-06-01")]
        )
    ]


def _make_stored_report(rng):
    slices = [
        ("os", "iOS"),
        ("os", "iOS "),
        ("gender", "1"),
        ("age", "unknown"),
        ("city", ""),
    ]
    random_rows = [
        {
            "event_date": date(2024, 8, day),
            "dimension": dimension,
            "dimension_value": value,
        }
        | {name: rng.randrange(2) for name in COUNTERS}
        for day in (12, 13)
        for dimension, value in rng.choices(slices, k=20)
    ]
    fixed_rows = [
        {
            "event_date": date(2024, 5, day),
            "dimension": dimension,
            "dimension_value": "1",
        }
        | dict.fromkeys(COUNTERS, 4)
        for day, dimensions in [
            (1, ["os", "gender", "age", "age", "city"]),
            (2, ["os", "age", "city"]),
        ]
        for dimension in dimensions
    ]
    return random_rows + fixed_rows


def _parse_dates(columns, date_strings):
    return {
        column: value and date.fromisoformat(value)
        for column, value in zip(columns, date_strings, strict=True)
    }


def _make_experiments():
    designs = [
        (2, 1, "2024-06-28", "2024-07-04"),
        (3, 0, "2024-06-01", "9999-12-31"),
        (2, 2, "2024-07-15", "2024-07-15"),
        (1, 3, "2024-07-10", "2024-07-01"),
        (99, 1, "2024-07-01", "2024-07-20"),
        (5, 6, "2024-07-01", "2024-07-05"),
        (5, 7, "2024-07-01", "2024-07-05"),
        (8, 6, "2024-07-01", "2024-07-05"),
    ]
    return [
        {
            "experiment_id": experiment_id,
            "test_group": test_group,
            "control_group": control_group,
        }
        | _parse_dates(["start_date", "end_date"], dates)
        for experiment_id, (test_group, control_group, *dates) in enumerate(designs)
    ]


def _make_campaigns():
    periods = [
        ("2024-06-21", "2024-07-12", "2024-07-18", "2024-08-01"),
        ("2024-07-10", "2024-07-12", "2024-07-12", None),
        ("2024-07-20", "2024-07-20", "2024-07-25", "2024-07-22"),
        ("2024-01-01", "2024-08-01", "2024-08-03", "2030-01-01"),
        ("2025-01-01", "2025-02-01", "2025-02-03", "2025-03-01"),
    ]
    date_columns = ["baseline_start", "start_date", "end_date", "followup_end"]
    return [
        {"campaign_id": campaign_id} | _parse_dates(date_columns, dates)
        for campaign_id, dates in enumerate(periods)
    ]


def generate_edge_case_tables(seed=0):
    """Generate the rows of every input table, keyed by table name."""
    rng = random.Random(seed)
    messages = [
        message(
            receiver_id=rng.choice([1, 2, 2, 500, *USER_IDS[:8]]),
            **_random_attributes(rng),
        )
        for _ in range(1_200)
    ]
    return {
        "feed_actions": _make_feed(rng),
        "message_actions": _with_duplicates(rng, messages),
        "log_exports": _make_exports(rng),
        "stored_report": _make_stored_report(rng),
        "experiments": _make_experiments(),
        "campaigns": _make_campaigns(),
    }


def write_edge_case_tables(output_dir, seed=0):
    """Write all edge-case tables to `output_dir`."""
    write_tables(output_dir, **generate_edge_case_tables(seed))
