"""Generators for a small edge-case archive with many ties, boundary values and malformed rows.

All names, addresses and corrupted lines are synthetic test data.
"""

from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from logtimeline.functions.clock import EPOCH, to_micros
from logtimeline.queries.settings import ARCHIVE_TIME
from logtimeline.sources.archive import SCHEMAS

SECOND = 1_000_000
PREFIXES = ["", "", "", "-", "eu-oak-", "Oak-"]
PAGES = ["", "search", "item", "basket", "checkout"] * 3 + [
    "Item",
    "café/menü",
    "😀",
    "～",
    "a:",
]
LEVELS = ["INFO", "DEBUG", "WARNING", "ERROR", "ERROR", "CRITICAL", "info", "WARN"]
REFERRERS = [
    *(
        "-",
        "",
        "HTTP://Ötzi.TEST:80/x",
        "https://",
        "ftp://far.test/",
        "https://oak.example",
    ),
    *(
        "https://far.test#a] ",
        *(f"https://oak.example/{page}?x" for page in sorted(set(PAGES))),
    ),
]
ZONES = [
    None,
    "UTC",
    "Europe/Berlin",
    "America/New_York",
    "Asia/Kolkata",
    "Mars/Base",
    "",
    "+02",
]
FILE_NAMES = [
    *(
        "a.log",
        "a.log.1",
        "a.log.2",
        "a.log.10",
        "a.log-20241101",
        ".a.log.swp",
        "A.LOG",
    ),
    *("_catalog é.txt", "notes.txt", "😀log", "～log 3", "b:[log]*%20"),
]
DATES = [
    *(
        "2024-10-27",
        "2024-11-03",
        "2024-11-04",
        "2024-03-31",
        "2024-02-30",
        "2024-13-01",
    ),
    *(
        "1969-12-31",
        "04/Nov/2024",
        "04/NOV/2024",
        "27/Okt/2024",
        "(03/Nov/2024)",
        "3024-01-01",
    ),
]
CLOCK_TIMES = [
    *("2:30:00", "01:30:00", "23:59:30,5", "12:00:00.25"),
    *("9:05", "24:00:00", "10:00:60", "7", ""),
]
UTC_OFFSETS = [
    "+01:00",
    "+0100",
    "-4",
    "+5:30",
    "-00",
    "+18:00",
    "+18:01",
    "+01:60",
    "+100",
    "Z",
]
JUNK_LINES = [
    "",
    " ",
    "\t\xa0",
    "\tat shop.cart line 7",
    "# opened",
    "[] () 2024",
    "cut\rline",
    "\x1c",
]

# Generated events cluster around the time boundaries at which job behaviour changes.
BOUNDARY_TIMES = [
    *(
        datetime(2024, 10, *time, tzinfo=UTC)
        for time in [(7, 0), (25, 12), (27, 23), (28, 0)]
    ),
    *(datetime(2024, 11, *time, tzinfo=UTC) for time in [(1, 16), (4, 0)]),
    *(ARCHIVE_TIME - timedelta(days=days) for days in (0, 1, 30)),
]


def write_archive(folder: Path, **tables: list[tuple]) -> str:
    """Write the given rows as a Parquet archive. Omitted tables are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def write_edge_case_archive(folder: Path, seed: int = 1) -> str:
    rng = Random(seed)
    messages = _generate_messages(rng)
    return write_archive(
        folder,
        **_generate_log_tables(rng),
        topic_messages=messages,
        offset_commits=_generate_offset_commits(rng, messages),
        producer_calls=_generate_producer_calls(rng),
        request_records=_generate_request_records(rng),
        response_records=_generate_response_records(rng),
        level_rules=[
            ("repeated", 2, ["INFO", None, "INFO", "DEBUG"], r"^\[|\]$"),
            ("pattern", 2, ["ERR.R|WARN$", "(?i)critical"], "[^A-Za-z]"),
            ("only_nulls", 2, [None], None),
            ("empty_entry", 2, [""], ".*"),
            ("negative", -1, ["INFO"], ""),
            ("accented", 3, ["café/menü"], ":$"),
            ("bad_entry", 2, ["INFO", "("], None),
            ("bad_clean_up", 2, [], "["),
            ("all_null", None, None, None),
        ],
    )


def _stamp_to_datetime(stamp_us: int) -> datetime:
    return EPOCH + timedelta(microseconds=stamp_us)


def _generate_access_line(
    rng: Random, timestamp: str, page: str, status: str | None = None
) -> str:
    choice = rng.choice
    gateway_ip = "192.0.2.1"
    client_ip = (
        gateway_ip
        if status
        else choice([gateway_ip, "ann", f"192.0.2.{rng.randrange(99)}"])
    )
    user = choice(["-", "ann", "ann", "Ann", 'x]"', f"user{rng.randrange(60)}"])
    status = status or choice(
        ["200", "200", "200", "302", "401", "404", "500", "504", "099", "999"]
    )
    request = f"{choice(['GET', 'GET', 'POST', 'HEAD'])} /{page}{choice(['', '?', '?a?b'])} HTTP/1.1"
    header_fields = choice(
        ["", f' "{choice(REFERRERS)}" "{choice(["-", "", "probe/1 (x)"])}"']
    )
    size = choice(["-", "0", "007", "999999999999", str(rng.randrange(9999))])
    return (
        f'{client_ip} - {user} [{timestamp}] "{request}" {status} {size}{header_fields}'
    )


def _generate_app_line(rng: Random, timestamp: str, page: str) -> str:
    typical_detail = f"Took {rng.randrange(99)} ms for {page} 7"
    detail = rng.choice([typical_detail, "INFO lost", "a for for \xa0b\tc d", " x for"])
    return f"{timestamp} [{rng.choice(LEVELS)}] {page or 'index'}: {detail}"


def _maybe_corrupt_line(rng: Random, line: str) -> str:
    variants = [
        f" {line}\t",
        line.replace(" ", "\xa0", 1),
        line[:30],
        line[9:],
        f"[] {line}",
    ]
    return rng.choice([line] * 25 + variants + [rng.choice(JUNK_LINES)])


def _generate_messages(rng: Random) -> list[tuple]:
    choice = rng.choice
    rows = []
    offsets = count(2**40)
    short_gaps = [0] * 9 + [
        1,
        SECOND,
        SECOND,
        4 * SECOND,
        10 * SECOND,
        10 * SECOND + 1,
        60 * SECOND,
    ]
    long_gaps = [
        300 * SECOND,
        600 * SECOND,
        600 * SECOND + 1,
        1800 * SECOND,
        1800 * SECOND + 1,
    ]
    delays = [0, 1, SECOND, 600 * SECOND] * 6 + [600 * SECOND + 1, -1, 500_000 * SECOND]
    bad_bytes = [
        b"\xff",
        b"\xe2\x82",
        b"\xed\xa0\x80",
        b"\xf0\x9f\x98",
        b"\x00",
        b"\nmore",
    ]
    for boundary in BOUNDARY_TIMES * 3:
        prefix = choice(PREFIXES)
        stamp_us = to_micros(boundary) - choice([60, 300, 1200]) * SECOND
        for scenario in rng.choices(["mixed", "mixed", "unanswered", "guessing"], k=3):
            for _ in range(40):
                stamp_us += choice(
                    short_gaps + (long_gaps if scenario == "unanswered" else [])
                )
                if scenario == "mixed" and rng.random() < 0.6:
                    topic = f"{prefix}responses"
                    line = _generate_app_line(
                        rng, f"{_stamp_to_datetime(stamp_us):%F %T}", choice(PAGES)
                    )
                else:
                    topic = f"{prefix}requests"
                    status = "401" if scenario == "guessing" else None
                    timestamp = f"{_stamp_to_datetime(stamp_us):%d/%b/%Y:%T} {choice(['+00:00'] * 30 + UTC_OFFSETS)}"
                    line = _generate_access_line(rng, timestamp, choice(PAGES), status)
                encoded_line = _maybe_corrupt_line(rng, line).encode()
                payload = choice(
                    [encoded_line] * 30 + [None, encoded_line + choice(bad_bytes)]
                )
                topic = choice([topic] * 60 + ["", "requests-old", "audit"])
                recorded_us = choice(
                    [stamp_us] * 90
                    + [stamp_us // 1000, -1, -(2**62), stamp_us + 7200 * SECOND]
                )
                for _ in range(choice([1] * 15 + [3])):
                    arrived_at = _stamp_to_datetime(stamp_us + choice(delays))
                    rows.append(
                        (
                            topic,
                            choice([0, 0, 7]),
                            next(offsets),
                            payload,
                            recorded_us,
                            arrived_at,
                        )
                    )
    rng.shuffle(rows)
    return rows


def _generate_log_tables(rng: Random) -> dict[str, list[tuple]]:
    choice = rng.choice
    dirs = []
    files = []
    lines = []
    publish_marks = []
    timestamps_us = [
        to_micros(boundary) + offset_us
        for boundary in BOUNDARY_TIMES
        for offset_us in (0, 123_457)
    ]
    for dir_id in range(-25, 0):
        series = choice(["requests", "responses", "responses", "jobs"])
        if dir_id != -7:
            topic = choice(PREFIXES) + series
            language = choice([None, "de", "pt", "x"])
            dirs.append((dir_id, "host.test", "/logs", topic, choice(ZONES), language))
        if dir_id % 3:
            publish_marks.append((dir_id, choice(timestamps_us[:8]) / SECOND))
        for name in rng.sample(FILE_NAMES, choice([0, 2, 5, 9])):
            file_id, line_no = -len(files) - 1, 0
            files.append(
                (
                    file_id,
                    dir_id,
                    name,
                    rng.random() < 0.9,
                    _stamp_to_datetime(choice(timestamps_us)),
                )
            )
            for _ in range(choice([0, 1, 12, 25])):
                line_no += choice([1] * 9 + [2])
                lines.append(
                    (
                        file_id,
                        line_no,
                        _maybe_corrupt_line(rng, _generate_file_line(rng, series)),
                    )
                )
    return {
        "log_dirs": dirs,
        "log_files": files,
        "log_lines": lines,
        "publish_marks": publish_marks,
    }


def _generate_file_line(rng: Random, series: str) -> str:
    choice = rng.choice
    if rng.random() < 0.2:
        return choice(JUNK_LINES)
    if series == "requests":
        day = choice(["03/Nov", "27/Oct", "27/OKT", "27/out", "31/MÄR", "31/Nov"])
        timestamp = f"{day}/2024:{choice(CLOCK_TIMES[:2] * 4 + CLOCK_TIMES)} {choice(UTC_OFFSETS[:4] + UTC_OFFSETS)}"
        return _generate_access_line(rng, timestamp, choice(PAGES))
    if series == "responses":
        timestamp = (
            f"{choice(DATES[:4] + DATES[:7])} {choice(CLOCK_TIMES[:4] + CLOCK_TIMES)}"
        )
        return _generate_app_line(rng, timestamp, choice(PAGES))
    tokens = [
        choice(DATES),
        choice(DATES),
        choice(CLOCK_TIMES),
        choice(UTC_OFFSETS),
        "job",
    ]
    return " ".join(rng.sample(tokens, 4))


def _generate_offset_commits(rng: Random, messages: list[tuple]) -> list[tuple]:
    rows = [
        (rng.choice("abc"), topic, partition, offset, rng.choice(BOUNDARY_TIMES[:2]))
        for topic, partition, offset, *_ in rng.sample(messages, 30)
    ]
    orphan_commits = [
        ("a", "gone", 0, 5, ARCHIVE_TIME),
        ("d", "requests", 99, 5, ARCHIVE_TIME),
    ]
    return rows + rows[:5] + orphan_commits


def _generate_producer_calls(rng: Random) -> list[tuple]:
    choice = rng.choice
    texts = [
        None,
        "",
        "plain/text",
        'say "\\u00AB"\\',
        "\x00\x0b\x1f\x7f\b\f\n\r\t",
        "é 😀",
    ]

    def generate_entry() -> tuple | None:
        caller = choice([None, (choice(texts), None)])
        labels = choice([None, [], texts])
        attrs = (
            choice(texts),
            "INFO",
            choice([None, -(2**62)]),
            choice([None, True]),
            choice(texts),
        )
        record = (*attrs, caller, labels)
        return choice([None, (None, None), (choice(texts), record), (None, record)])

    def generate_payloads() -> list | None:
        return choice([None, []] + [[generate_entry(), generate_entry()]] * 6)

    epochs = [1730808900.123456, -1.0000019, 0.1 + 0.2] * 3 + [
        None,
        float("nan"),
        float("-inf"),
    ]
    rows = [
        (
            call_id,
            choice([None, "", "audit", "audit"]),
            choice(epochs),
            generate_payloads(),
        )
        for call_id in range(80)
    ]
    return rows + rows[:9]


def _generate_request_records(rng: Random) -> list[tuple]:
    def fuzz_field(value):
        return rng.choice([value] * 20 + [None, None, "", 'a "b"', "a\nb", "\r"])

    rows = [
        (
            *(
                record_id,
                _generate_record_time(rng),
                fuzz_field("192.0.2.1"),
                fuzz_field("ann"),
                fuzz_field("GET"),
            ),
            *(
                fuzz_field("/é?1"),
                fuzz_field("HTTP/1.1"),
                rng.choice([200, 7, -1, None]),
            ),
            *(rng.choice([None, 2**40]), fuzz_field(None), fuzz_field(None)),
        )
        for record_id in range(120)
    ]
    return rows + rows[:9]


def _generate_response_records(rng: Random) -> list[tuple]:
    uris = ["/", "/?", "/?a?b", "/item?7", "//a b ", "/é", "item", "", "/a\rb", None]
    rows = [
        (
            record_id,
            _generate_record_time(rng),
            rng.choice([*LEVELS, "", None]),
            rng.choice(uris),
        )
        for record_id in range(80)
    ]
    return rows + rows[:9]


def _generate_record_time(rng: Random) -> datetime | None:
    pre_boundary_times = [
        _stamp_to_datetime(to_micros(boundary) - 1)
        for boundary in (EPOCH, *BOUNDARY_TIMES)
    ]
    return rng.choice([None, *pre_boundary_times, *BOUNDARY_TIMES])
