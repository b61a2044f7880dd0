"""A small synthetic test dataset dense with edge cases.

The data is skewed: one symbol holds a third of the rows. It includes nulls, NaNs, infinities, exact duplicates, ties,
pre-1970 dates, names that sort differently by UTF-16 and by code point, deliberately malformed text, and rows removed
more often than added. Numbers are multiples of a power of two, so their sums do not depend on summation order.
"""

import random
from pathlib import Path

import pyarrow.parquet as pq

from barlake.sources.catalog import TABLE_SCHEMAS, table_path
from tests.helpers import INF, NAN, make_arrow_table, make_timestamp, day

HOT = "HOT"
EDGE_CASE_NAMES = [
    "A",
    "a",
    " A",
    "A\u00a0",
    "B.B",
    "NA",
    "Ａ",
    "\U0001f4c8",
    'Q"Q',
    "C,D",
    "E\\",
    "#F",
    "L" * 3000,
]
CORRECTED_NAMES = [
    HOT,
    *EDGE_CASE_NAMES[1:],
    *EDGE_CASE_NAMES[5:9],
    None,
    "",
    "N\nN",
    "N\nN",
]
OLD_DAY = -25_000
DELIVERIES = [-1, 2, 10]
VERSIONS = [0, 3, 40, 73, 80, 94, 95]
OPERATIONS = ["STREAMING UPDATE", "MERGE", "STREAMING UPDATE", "DELETE"]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate the rows of every catalog table, keyed by table name."""
    rng = _RandomDataGenerator(seed)
    return {
        "feed_lines": [
            (
                i * 3,
                i // 20,
                delivery,
                make_timestamp(day_offset, 22),
                rng.line(day_offset),
            )
            for i, (delivery, day_offset) in enumerate(rng.arrivals(500, days=9))
        ],
        "history_lines": [
            (-i * 7, rng.line(rng.randrange(195, 215))) for i in range(400)
        ],
        "bronze_bars": rng.repeating(
            [
                (*rng.bar(1090 + day_offset), load_id)
                for load_id, day_offset in rng.arrivals(700, days=60)
            ]
        ),
        "bronze_wide_bars": [
            (*rng.bar(1160), rng.number(50), rng.choice([None, "", "X"]), 11)
            for _ in range(30)
        ],
        "silver_bars": rng.repeating(
            [
                (*rng.bar(day_offset), load_id)
                for load_id, day_offset in rng.arrivals(700, days=50)
            ]
        ),
        "gold_days": rng.repeating(
            rng.steady_series() + [rng.gold_row(range(200, 300)) for _ in range(1500)]
        ),
        "gold_commits": [
            (version, make_timestamp(433 + i, 12), OPERATIONS[i % 4], None, i)
            for i, version in enumerate(VERSIONS)
        ],
        "gold_changes": rng.changes(),
        "corrections": [(name, *rng.record()[1:]) for name in CORRECTED_NAMES],
        "restatements": [
            (-i, rng.choice(DELIVERIES), *rng.record()) for i in range(300)
        ],
        "watchlist": [
            (name,) for name in (HOT, "a", "FLAT", "ONCE", "TWIN 1", "ABSENT")
        ],
    }


def write_tables(tables: dict[str, list[tuple]], data_dir: Path) -> str:
    """Write each catalog table as a directory of two Parquet files. Tables missing from `tables` are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        path = Path(table_path(data_dir, name))
        path.mkdir()
        for part in range(2):
            pq.write_table(
                make_arrow_table(tables.get(name, [])[part::2], schema),
                path / f"part-{part}.parquet",
            )
    return str(data_dir)


class _RandomDataGenerator(random.Random):
    def sometimes(self, edge_cases: list, default, share: float = 0.12):
        return self.choice(edge_cases) if self.random() < share else default

    def name(self) -> str | None:
        return self.sometimes(
            [HOT], self.choice([*EDGE_CASE_NAMES, None, ""]), share=1 / 3
        )

    def number(self, mean: float, stddev: float = 2.0) -> float | None:
        value = round(self.gauss(mean, stddev) * 64) / 64
        return self.sometimes(
            [None, None, NAN, NAN, INF, -INF, 0.0, -1.0, 2.0, -2.0, -896.0, 10 * value],
            value,
        )

    def repeating(self, rows: list[tuple]) -> list[tuple]:
        return rows + self.choices(rows, k=len(rows) // 20)

    def arrivals(self, count: int, days: int) -> list[tuple[int, int]]:
        return [
            (DELIVERIES[i * len(DELIVERIES) // count], i * days // count)
            for i in range(count)
        ]

    def bar(self, day_offset: int) -> tuple:
        date = self.sometimes(
            [None, day(OLD_DAY), day(day_offset - 4), day(day_offset - 20)],
            day(day_offset),
        )
        return date, *(self.number(mean) for mean in (50, 54, 46, 50, 900)), self.name()

    def line(self, day_offset: int) -> str:
        date, *numbers, name = self.bar(day_offset)
        fields = [
            self.sometimes(
                ["2022-02-30", "03.01.2022", f" {date} ", str(day(day_offset + 1))],
                str(date or ""),
            )
        ]
        for number in numbers:
            formatted = (
                "" if number in (None, INF, -INF) else str(number).replace("nan", "NaN")
            )
            edge_cases = [
                "NA",
                "NULL",
                "$5",
                '"1,000"',
                " 7.5 ",
                "1e2",
                "16777217",
                "33554435",
                "999999999999999",
            ]
            fields.append(self.sometimes(edge_cases, formatted))
        name = name or ""
        fields.append(
            '"' + name.replace('"', '""') + '"' if set(name) & set(',"') else name
        )
        csv_line = ",".join(fields)
        invalid_lines = [
            "",
            "  ",
            "date,open,high,low,close,volume,Name",
            "# no data",
            ",,,,,,",
            "\U0001f4c8",
            "Ａ",
        ]
        return self.sometimes(
            [*invalid_lines, ",".join(fields[:3]), csv_line + ",", csv_line + ",x,y"],
            csv_line,
        )

    def gold_row(self, days: range) -> tuple:
        day_offset = self.choice(days)
        timestamp = self.sometimes(
            [None, make_timestamp(day_offset, 16), make_timestamp(OLD_DAY, 16)],
            make_timestamp(day_offset),
        )
        volume = self.sometimes([8192.0], self.number(900, 100), share=0.03)
        return self.name(), timestamp, self.number(1), volume, self.number(0)

    def steady_series(self) -> list[tuple]:
        rows = [
            ("ONCE", make_timestamp(200), 1.0, 1.0, 3.0),
            ("ONCE", make_timestamp(200), 1.0, 1.0, 1.7),
        ]
        for day_offset in range(200, 300):
            common_move = self.gauss(0, 2)
            moves = {
                f"TWIN {i}": round(self.gauss(common_move, 0.3) * 64) / 64
                for i in range(3)
            } | {"FLAT": 0.0}
            rows += [
                (name, make_timestamp(day_offset), 1.0, 512.0, move)
                for name, move in moves.items()
            ]
        return rows

    def changes(self) -> list[tuple]:
        rows = [self.gold_row(range(4)) for _ in range(120)]
        change_types = ["add", "add", "add", "remove", "remove", "ADD"]
        return [
            (
                self.choice([*VERSIONS, 50, 96]),
                self.choice(change_types),
                *self.choice(rows),
            )
            for _ in range(900)
        ]

    def record(self) -> tuple:
        name, timestamp, *numbers = self.gold_row(range(195, 205))
        edge_case_timestamps = [
            None,
            "",
            " ",
            "2022-02-30",
            "25.07.2022",
            str(day(200)),
            f" {timestamp} ",
            f"{day(200)} 25:00:00",
        ]
        edge_case_numbers = [
            None,
            "",
            "  ",
            "NA",
            "NULL",
            "2,5",
            " 2.5 ",
            "25E-1",
            ".5",
            "1f",
            'see "note", below',
        ]
        formatted = (
            None if value in (None, INF, -INF) else str(value).replace("nan", "NaN")
            for value in numbers
        )
        return (
            name,
            self.sometimes(edge_case_timestamps, str(timestamp), share=0.2),
            *(self.sometimes(edge_case_numbers, text, share=0.2) for text in formatted),
        )
