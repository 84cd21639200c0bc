"""A small gym dataset with edge cases in every table. All ids, names and malformed text are synthetic test data."""

import csv
import io
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.support import write_tables

SNAPSHOT = datetime(2024, 9, 28)
SHARED = "SHARED"
MEMBERS = [
    *(f"m{number:02d}" for number in range(110)),
    "007",
    "7",
    " m01",
    "M01",
    "NA",
    "é",
    "～",
    "\U0001f3cb",
]

UNPARSEABLE_TIMESTAMPS = [
    *(
        None,
        "",
        " ",
        "soon",
        "45321.25",
        "2024-02-30",
        "2023-02-29 06:00:00",
        "13/1/2024",
        "2024-3-5",
        "3/5/24",
    ),
    *(
        "2024-03-05 24:00:00",
        "2024-03-05 06:60:00",
        "2024-03-05 06:21",
        "2024-03-05 06:21:09.5",
    ),
    *(
        "2024-03-05 06:21:09Z",
        "2024-03-05 06:21:9Z",
        "2024-3-5 6:1:9+1:00",
        "2024-03-05_06:21:09",
    ),
    *(
        "\t2024-03-05",
        "2024-03-05\n",
        "3/5/2024 6:21:09",
        "3/5/2024 6:1",
        "２０２４-03-05",
    ),
    *(
        "1677-12-31",
        "1677-12-31 23:59:59",
        "2262-01-01 00:00:00",
        "9999-12-31",
        "0000-00-00 00:00:00",
    ),
    *("+2024-3-05 06:21:09", "02024-3-05 06:21:09", "20245-3-05 06:21:09"),
]
EDGE_CASE_TIMESTAMPS = [
    *(
        "1678-01-01",
        "1969-12-31 23:59:59",
        "1/1/1970 0:00",
        "2261-12-31T23:59:59",
        "2031-06-10 07:30:00",
    ),
    *(
        "2024-03-10 02:30:00",
        "2023-11-05 01:30:00",
        "2/29/2024",
        "2023-12-31",
        "2024-01-01",
        "2024-10-02",
    ),
]
CLASS_TYPES = [
    *(None, "", " ", "CrossFit", "Endurance", "ENDURANCE", "Endurance "),
    *("open-gym", "HIIT 45", "élan.`x`", "a,b"),
]
PLANS = [
    *("Unlimited", "VIP", "8x/month", "3\u00a0x week", "12X") * 3,
    *(
        None,
        "",
        "none",
        "Coach",
        " STAFF\t",
        "VIP Coach",
        "Box2x",
        "15xtra",
        "10 visits",
        "٣x",
        "é3x",
        "Day Pass",
    ),
]
NAMES = [
    None,
    "",
    " ",
    "Ann",
    "\tBo\u00a0",
    'Cy "Ace", Jr.',
    "Di\nDunn",
    "Ed\r\nEames",
    "岚",
    "back\\slash",
    "#1",
]
SCORES = [
    None,
    float("nan"),
    float("inf"),
    -float("inf"),
    0.0,
    -0.2,
    0.125,
    0.285,
    0.3,
    0.5,
    0.7,
    0.7000001,
    1.0,
    1.2,
]

ATTENDANCE_HEADERS = [
    [
        "member_id",
        "Member ID",
        "MEMBER",
        "memberId",
        "member--id",
        "\tmember_id",
        " member_id",
    ],
    ["class_ts", "DateTime", "Check-In Time", "checkin time", "Class/TS", "When"],
    ["class_type", "Class Type", "classType"],
]
ROSTER_HEADERS = [
    ["member_id", "ID", "memberId", "Member ID", "Member-ID", "Number"],
    ["status", "Membership Status"],
    ["plan", "Plan Name", "Membership-Type"],
    ["member_since", "First Checkin", "Joined"],
    ["plan_cancel_date", "Cancel Date", "planCancelDate", "plan_end_date", "Notes"],
    ["plan_end_date", "End Date", "planEndDate"],
    ["First", "firstName", "id"],
    ["Last", 'Last "family"\nname'],
]

RUN_METADATA = {
    "model_metadata_2024-01-06.json": (
        '{"model_type": "trees", "trained_on": "2024-01-06", "pr_auc": 0.5, "features": []}'
    ),
    "model_metadata_2024-01-13.json": (
        '\n {\n  "pr_auc": "0.25",\n  "recall_at_top_share": 1,\n  "features": ["a", null, 3]\n}\n'
    ),
    "model_metadata_2024-01-20.json": '{"model_type": 7, "trained_on": ["x"], "pr_auc": true, "features": "[1]"}',
    "model_metadata_2024-01-27.json": '{"best": {"pr_auc": 0.9}, "precision_at_top_share": 1e-2, "features": {"a": 1}}',
    "model_metadata_2024-02-03.json": '{"pr_auc": "n/a", "PR_AUC": 0.4, "model_type": null, "trained_on": ""}',
    "model_metadata_2024-02-10.json": '{"pr_auc": 0.5} and more',
    "model_metadata_2024-02-17.json": '{"pr_auc": 0.5}]',
    "model_metadata_2024-02-24.json": '{"pr_auc": 0.5}, {"pr_auc": 0.6}',
    "model_metadata_2024-03-02.json": '[{"pr_auc": 0.5}]',
    "model_metadata_2024-03-09.json": "{'pr_auc': 0.5}",
    "model_metadata_2024-03-16.json": "",
    "model_metadata_2024-03-23.json": "{}",
    "model_metadata_2024-03-30_trees.json": '{"model_type": "trees", "pr_auc": 0.5, "features": ["a"',
    "model_metadata.json": '{"pr_auc": 0.1}',
    "model_metadata_2025.JSON": '{"pr_auc": 0.1}',
}
MODEL_ARCHIVE = [
    (
        date(2024, 7, 6),
        ["plan", "plan_x"],
        [("plan", ["x", None])],
        [0.25, 0.5, 0.125, 0.125, 9.0],
    ),
    (
        date(2024, 7, 13),
        None,
        [None, (None, ["a"]), ("b", None), ("c", []), ("d", ["1", "1"])],
        [0.5, None],
    ),
    (
        date(2024, 7, 20),
        [None, "", " a", 'b,"c"', "d\ne", "f", "f"],
        None,
        [0.5, 0.25, float("nan"), float("inf"), 0, 1, -1],
    ),
    (date(2024, 7, 27), ["a"], [], []),
    (date(2024, 8, 3), [], [], [1.0]),
    (date(2024, 9, 21), ["a"], [], None),
]


def spell(rng, ts):
    """Format a timestamp in a randomly chosen lossless format."""
    variants = [
        f"{ts:%Y-%m-%d %H:%M:%S}",
        f"{ts:%Y-%m-%dT%H:%M:%S}",
        f"  {ts:%Y-%m-%d %H:%M:%S} ",
    ]
    if not ts.second:
        variants += [
            f"{ts.month}/{ts.day}/{ts.year} {ts.hour}:{ts:%M}",
            f"{ts:%m/%d/%Y %H:%M}",
        ]
    if ts.time() == datetime.min.time():
        variants += [f"{ts:%Y-%m-%d}", f"{ts.month}/{ts.day}/{ts.year}"]
    return rng.choice(variants)


def random_timestamp(rng, min_days_ago=-3, max_days_ago=420):
    """A time that often lies on a midnight, or a second beside one, some days before the snapshot."""
    return SNAPSHOT - timedelta(
        rng.randint(min_days_ago, max_days_ago), rng.choice([0, 0, 0, 1, -1, 6 * 3600])
    )


def attendance(rng):
    visits = [(SHARED, random_timestamp(rng)) for _ in range(1200)]
    for member in MEMBERS[5:]:
        min_days_ago = rng.choice([-3, 0, 14, 25, 40, 50, 60, 70, 200])
        max_days_ago = min_days_ago + rng.choice([0, 30, 90, 200, 420])
        visits += [
            (member, random_timestamp(rng, min_days_ago, max_days_ago))
            for _ in range(rng.choice([1, 2, 8, 30, 60]))
        ]
    delays = [timedelta(0)] * 6 + [
        timedelta(7),
        timedelta(7, 1),
        timedelta(40),
        timedelta(-2),
    ]
    rows = [
        (member, spell(rng, ts), rng.choice(CLASS_TYPES), ts + rng.choice(delays))
        for member, ts in visits
    ]
    rows += [
        (rng.choice(MEMBERS[3:]), text, None, random_timestamp(rng))
        for text in UNPARSEABLE_TIMESTAMPS + EDGE_CASE_TIMESTAMPS
    ]
    rows += [
        (member, text, "Endurance", random_timestamp(rng))
        for member in (None, "")
        for text in ("2024-09-01", "soon")
    ]
    rows += rng.sample(rows, 200)
    return rng.sample(rows, len(rows))


def memberships(rng):
    def pick_raw_date(timestamps):
        return rng.choice([None, None, "n/a", *(spell(rng, ts) for ts in timestamps)])

    rows = []
    for member in [*MEMBERS[:95], *MEMBERS[-3:], None, "", *[SHARED] * 60]:
        start_times = [random_timestamp(rng, -3, 800) for _ in range(3)]
        end_times = [random_timestamp(rng, -40, 120) for _ in range(2)]
        received_times = [random_timestamp(rng, -3, 200), random_timestamp(rng, 85, 92)]
        for _ in range(rng.choice([1, 1, 2, 5])):
            status = rng.choice([None, "Active", "CANCELLED "])
            dates = map(pick_raw_date, (start_times, end_times, end_times))
            rows.append(
                (
                    member,
                    status,
                    rng.choice(PLANS),
                    *dates,
                    *rng.choices(NAMES, k=2),
                    rng.choice(received_times),
                )
            )
    rows += rng.sample(rows, 30)
    return rng.sample(rows, len(rows))


def retail_purchases(rng):
    amounts = [
        None,
        *map(Decimal, ("0", "4.50", "-4.50", "0.10", "99999999.99", "-20.00")),
    ]
    buyers = [None, "", "stranger", *MEMBERS[:60], *[SHARED] * 30]
    rows = [
        (
            purchase_id,
            rng.choice(buyers),
            rng.choice([None, *[random_timestamp(rng, -3, 100)] * 9]),
            rng.choice(amounts),
            None,
        )
        for purchase_id in range(700)
    ]
    return rows + rng.sample(rows, 80)


def external_scores(rng):
    dates = [
        date(2024, 7, 6),
        date(2024, 7, 7),
        date(2024, 8, 2),
        date(2024, 8, 3),
        date(2024, 9, 1),
        date(2024, 9, 2),
    ]
    rows = [
        (member, day, rng.choice([rng.choice(SCORES), 0.75, rng.random()]))
        for day in dates
        for member in rng.sample([*MEMBERS, SHARED, "stranger", ""], 110)
    ]
    rows += [("m20", date(2024, 8, 10), None), ("stranger", date(2024, 9, 28), 0.9)]
    rows += rng.sample(rows, 60)
    return rng.sample(rows, len(rows))


def make_messy_csv(rng, header_choices, rows):
    """Serialize rows as CSV with shuffled and renamed columns, ragged records, empty lines and mixed quoting."""
    column_order = rng.sample(range(len(header_choices)), len(header_choices))
    line_ending = rng.choice(["\n", "\r\n"])
    buffer = io.StringIO()
    buffer.write(rng.choice(["", "\N{BOM}", line_ending, "\N{BOM}" + line_ending]))
    writer = csv.writer(
        buffer,
        lineterminator=line_ending,
        quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    )
    writer.writerow([rng.choice(header_choices[index]) for index in column_order])
    for row in rows:
        record = [row[index] for index in column_order]
        writer.writerow(
            rng.choice([*[record] * 7, record[:-1], [*record, "surplus"], []])
        )
    return rng.choice([buffer.getvalue(), buffer.getvalue().removesuffix(line_ending)])


def export_files(rng, checkins, roster):
    rows = [
        (1, "Attendance.csv", ""),
        (2, "attendance.csv", "member_id,class_ts"),
        (2, "Members.csv", "plan"),
    ]
    rows += [
        (3, "Attendance.csv", "member,datetime\n7,2024-05-01\n"),
        (3, "Members.csv", "\N{BOM}"),
    ]
    for folder_id in range(4, 70):
        members = set(rng.sample(MEMBERS, 6))
        checkin_rows = [row for row in checkins if row[0] in members][
            : rng.choice([0, 3, 40, 40])
        ]
        rows.append(
            (
                folder_id,
                "Attendance.csv",
                make_messy_csv(rng, ATTENDANCE_HEADERS, checkin_rows),
            )
        )
        if folder_id % 5:
            roster_rows = [row for row in roster if row[0] in members and folder_id % 7]
            rows.append(
                (
                    folder_id,
                    "Members.csv",
                    make_messy_csv(rng, ROSTER_HEADERS, roster_rows),
                )
            )
    return rows


def write(output_dir, seed=7):
    """Write all the raw tables and return the output directory."""
    rng = random.Random(seed)
    checkins = attendance(rng)
    roster = memberships(rng)
    return write_tables(
        output_dir,
        attendance=checkins,
        memberships=roster,
        retail_purchases=retail_purchases(rng),
        external_scores=external_scores(rng),
        export_files=export_files(rng, checkins, roster),
        run_metadata=list(RUN_METADATA.items()),
        model_archive=MODEL_ARCHIVE,
    )
