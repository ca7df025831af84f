"""Small synthetic input tables with a high density of edge cases.

Values are sampled from short lists, so ties, overlaps and adjacent intervals are common. To
simulate skew, about a third of each table belongs to one account, and one row is duplicated many
times. Malformed strings in this module are intentional.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from spanwise.functions.dates import OPEN_END
from spanwise.sources import schemas

SKEWED_ACCOUNT_ID = 2**40 + 7

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,2)": pa.decimal128(10, 2),
}
# Includes the NFC and NFD forms of one letter, and two characters that sort in reverse in UTF-16.
_PLANS = [
    "OAK",
    "ELM",
    "FIR",
    "OAK",
    "ELM",
    "oak",
    "OAK ",
    "",
    "\xc9",
    "E\u0301",
    "\uff21",
    "🌲",
]
_AMOUNTS = [
    "0.00",
    "0.01",
    "-0.02",
    "1.00",
    "1.01",
    "-1.01",
    "25.50",
    "25.50",
    "99999999.99",
]
_EDGE_CASE_DATES = [
    date(1900, 1, 1),
    date(2023, 11, 30),
    date(2023, 12, 31),
    date(2024, 1, 1),
    date(2024, 2, 29),
    date(2024, 3, 15),
    date(2024, 6, 30),
    date(2024, 8, 31),
    date(2024, 12, 31),
    date(2025, 1, 1),
]
_INTRA_SESSION_GAPS = [
    timedelta(0),
    timedelta(microseconds=1),
    timedelta(seconds=7.25),
    timedelta(minutes=5),
    timedelta(minutes=15),
    timedelta(minutes=30),
    timedelta(minutes=30),
]
_INTER_SESSION_GAPS = [
    timedelta(minutes=30, microseconds=1),
    timedelta(hours=2),
    timedelta(days=1),
]
# Timestamps near year boundaries, the Unix epoch and New York's DST transitions.
_EDGE_CASE_TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 20),
    datetime(2023, 12, 31, 22, 30),
    datetime(2024, 3, 10, 1, 30),
    datetime(2024, 7, 3),
    datetime(2024, 9, 30, 23),
    datetime(2024, 11, 3, 0, 45),
    datetime(2024, 12, 31, 23),
]


class _EdgeCaseDataGenerator(random.Random):
    def maybe(self, value):
        return None if self.random() < 0.04 else value

    def holey(self, *values):
        return tuple(map(self.maybe, values))

    def account(self):
        return SKEWED_ACCOUNT_ID if self.random() < 0.33 else self.randrange(-1, 40)

    def day(self):
        if self.random() < 0.6:
            return self.choice(_EDGE_CASE_DATES) + timedelta(self.randint(-1, 1))
        return date(2023, 10, 1) + timedelta(self.randrange(500))

    def end(self, start):
        nearby_end = start + timedelta(self.choice([-3, -1, 0, 0, 1, 2, 10, 30, 90]))
        return self.choices([nearby_end, self.day(), OPEN_END], [6, 2, 1])[0]

    def span(self):
        start = self.day()
        return start, self.end(start)

    def plan(self):
        return self.choice(_PLANS)

    def amount(self):
        return Decimal(self.choice(_AMOUNTS))

    def times(self, count, new_session_prob):
        ts = self.choice(_EDGE_CASE_TIMESTAMPS)
        for _ in range(count):
            yield ts
            ts += self.choice(
                _INTER_SESSION_GAPS
                if self.random() < new_session_prob
                else _INTRA_SESSION_GAPS
            )

    def with_copies(self, rows):
        non_null_rows = [row for row in rows if None not in row]
        rows = (
            rows
            + self.sample(rows, len(rows) // 10)
            + [self.choice(non_null_rows)] * 60
        )
        self.shuffle(rows)
        return rows

    def enrollment_snapshots(self):
        received_dates = [
            date(2024, month, 1) - timedelta(1) for month in (2, 4, 7, 8, 11)
        ]
        rows = []
        for member_id, (start, end) in [
            (self.account(), self.span()) for _ in range(120)
        ]:
            plan = self.plan()
            for received_date in sorted(self.choices(received_dates, k=4)):
                if self.random() < 0.4:
                    end = self.end(start)
                    plan = self.choice([plan, self.plan()])
                rows.append(self.holey(received_date, member_id, start, end, plan))
        return self.with_copies(rows)

    def enrollment_file_lines(self):
        member_ids = [
            "7",
            "007",
            '"8"',
            "9" * 18,
            "7",
            "8",
            "9" * 19,
            "+7",
            " 7",
            "٧",
            "",
        ]
        dates = ["2024-02-29", '"2024-01-01"', "9999-12-31", ""] * 4
        dates += [
            "2023-02-29",
            "2024-1-1",
            "2024/01/01",
            "2024-01-01T",
            "0000-01-01",
            '""',
        ]
        plans = [
            "OAK",
            '"A, ""B"""',
            "",
            '""',
            " ELM ",
            "a\\",
            '"open',
            'in"side',
            "A,B",
            '""""',
        ]
        long_line = '7,2024-01-01,,"' + 'x""' * 9000 + '"'
        edge_case_lines = ["", "7;2024-01-01;;OAK", "7,2024-01-01,", long_line]
        header = "member_id,enrollment_start,enrollment_end,plan_code"
        rows = []
        for file_name, month in [
            ("a.csv", 2),
            ("b.csv", 2),
            ("a.csv", 4),
            ("É.csv", 1),
        ]:
            lines = [
                ",".join(map(self.choice, (member_ids, dates, dates, plans)))
                for _ in range(80)
            ]
            numbered_lines = enumerate(
                [header, *lines, header, *edge_case_lines], start=1
            )
            rows += [
                (file_name, date(2024, month, 10), *line) for line in numbered_lines
            ]
        return rows

    def enrollments(self):
        return self.with_copies(
            [self.holey(self.account(), *self.span()) for _ in range(170)]
        )

    def reporting_periods(self):
        return [(f"p{index}", "audit", *self.span()) for index in range(30)]

    def staging_events(self):
        poll_times = [
            datetime(2024, 3, 10, 2, 30) + timedelta(hours=7 * step)
            for step in range(20)
        ]
        payloads = ['{"a":1}', '{"a": 1}', "", "null", "x|y", ' "q",\r\n\\ ', "🌲\t"]
        event_types = ["tap", "Tap", ""]
        events = [
            (
                f"e{self.randrange(90)}",
                user_id,
                self.choice(event_types),
                ts,
                self.choice(payloads),
            )
            for user_id in [self.account() for _ in range(20)]
            for ts in self.times(8, 0.15)
        ]
        earlier_ts = datetime(2024, 3, 1, 8)
        later_ts = datetime(2024, 3, 2, 8)
        colliding_events = [
            ("t", 1, f"tap|{earlier_ts}", later_ts, "p"),
            ("t", 1, "tap", earlier_ts, f"{later_ts}|p"),
        ]
        rows = []
        for poll_index, polled_at in enumerate(poll_times):
            batch = self.sample(events[: 20 + 8 * poll_index], 16)
            extra_events = [
                [],
                batch[:1],
                [],
                [(None, *batch[0][1:]), (*batch[1][:4], None)],
                batch[:1],
            ]
            batch += (
                colliding_events if poll_index == 7 else extra_events[poll_index % 5]
            )
            rows += [(*event, polled_at) for event in batch]
        return rows + [(*rows[0][:5], poll_times[12])] * 60

    def login_events(self):
        rows = [(SKEWED_ACCOUNT_ID, ts) for ts in self.times(400, 0)]
        rows += [(5, ts) for ts in self.times(35, 0)]
        for user_id in [self.maybe(self.randrange(25)) for _ in range(70)]:
            rows += [
                (user_id, self.maybe(ts)) for ts in self.times(self.randint(1, 25), 0.2)
            ]
        return self.with_copies(rows)

    def customer_plan_history(self):
        versions = [(self.account(), self.plan(), *self.span()) for _ in range(220)]
        flagged_versions = [
            (*row, (row[3] == OPEN_END) != (self.random() < 0.15)) for row in versions
        ]
        return self.with_copies([self.holey(*row) for row in flagged_versions])

    def plan_changes(self):
        rows = []
        for change_id in range(220):
            effective_date = self.choice(
                [self.day(), date(2025, 2, 10) + timedelta(self.randrange(6))]
            )
            recorded_at = datetime.combine(self.day(), datetime.max.time())
            rows.append(
                (
                    change_id,
                    self.account(),
                    *self.holey(self.plan(), effective_date),
                    recorded_at,
                )
            )
        return self.with_copies(rows)

    def plan_rates(self):
        end_dates = {
            (self.plan(), start): end for start, end in [self.span() for _ in range(60)]
        }
        return [
            (plan, start, end, self.amount())
            for (plan, start), end in end_dates.items()
        ]

    def profile_polls(self):
        profiles = {}
        for customer_id in [self.account() for _ in range(70)]:
            for polled_at in self.times(6, 0.5):
                status = self.choice(["active", "active", "active", "Active", "closed"])
                test_arm = self.choice(["a", "a", "b", None])
                profiles[customer_id, polled_at] = self.holey(status, "North", test_arm)
        return self.with_copies([(*key, *profile) for key, profile in profiles.items()])

    def revenue_events(self):
        rows = [
            (self.randrange(300), self.account(), self.day(), self.amount())
            for _ in range(600)
        ]
        rows.append((1, SKEWED_ACCOUNT_ID, OPEN_END, Decimal(1)))
        return self.with_copies([self.holey(*row) for row in rows])

    def daily_revenue(self):
        regions = ["North"] * 4 + ["north", "North ", "Süd", "", "East", "West"]
        dates = [date(2024, 10, 15) + timedelta(offset) for offset in range(80)]
        rows = [
            self.holey(self.choice(regions), self.choice(dates), self.amount())
            for _ in range(350)
        ]
        rows += [("Even", dates[0], Decimal(sign)) for sign in (1, -1)] + [
            ("Blank", dates[0], None)
        ]
        rows += [("Idle", revenue_date, Decimal(0)) for revenue_date in dates[:30]]
        return self.with_copies(rows)


def to_arrow_table(table_name, rows):
    """Convert rows to an Arrow table using the input table's declared schema."""
    fields = [field.split(" ") for field in schemas.BY_TABLE[table_name].split(", ")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in fields]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_edge_case_tables(output_dir, seed=1):
    """Write every input table as a folder of two Parquet files."""
    for table_name in schemas.BY_TABLE:
        rows = getattr(_EdgeCaseDataGenerator(f"{table_name}-{seed}"), table_name)()
        table_dir = output_dir / f"{table_name}.parquet"
        table_dir.mkdir()
        for file_index in (0, 1):
            pq.write_table(
                to_arrow_table(table_name, rows[file_index::2]),
                table_dir / f"part-{file_index}.parquet",
            )
