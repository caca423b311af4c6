"""Small synthetic test tables with fake chats, fake customers and deliberately malformed lines.

Values are sampled from small pools so that ties, duplicates, nulls and boundary cases are frequent.
"""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from sievehouse.sources.tables import TABLE_SCHEMAS, get_table_path

HEADER = "IssuerId,IssuerId2,BusinessDate,StateCode,SourceName,NetworkName,NetworkURL,custnum,MarketCoverage,DentalOnlyPlan"

_HEADER_VARIANTS = [
    "custnum,IssuerId2,BusinessDate,STCD, srcnm ,NetworkName,NetworkURL,ISSUERID,MarketCoverage,Tier",
    "IssuerId,IssuerId,BusinessDate,StateCode,stcd,NetworkName,NetworkURL,custnum,MarketCoverage",
    f"{HEADER},Tier",
    "custnum",
    "İssuerId,\tcustnum",
]
_NAMES = [
    "Net 1",
    "net-2",
    "NET",
    "Nét",
    "NÉT",
    "Other",
    "[7]",
    "a@b\\c",
    "😀",
    "～",
    " Net ",
    'The "Net"',
    "x~y",
]
_EDGE_CASE_URLS = ["httpsx", "HTTP://a.example", " http://x", "ftp://x"]
_URLS = ["https://a.example", "https://b.example", "http://a.example", *_EDGE_CASE_URLS]
_CLEAN_FIELDS = [
    ["1", "12", "+1", "007"],
    ["23", "3"],
    ["2019-10-01", "2019-10-02", "2019-10-02", "2020-02-29"],
    ["AA", "AA", "BB", "CC", "aa", "ZZ"],
    ["S"],
    _NAMES,
    _URLS,
    ["1", "2", "03", "4", "5", "6", "7", "-8", "9223372036854775807", "404"],
    ["Personal", "Retiree"],
    ["Yes", ""],
]
_BAD_FIELDS = [
    "",
    "",
    " ",
    " 1",
    "1.0",
    "1e2",
    "１",
    "9223372036854775808",
    "2019-02-29",
    "2019-1-1",
    "0000-01-01",
    "-",
]
_EDGE_CASE_WORDS = ["", "é", "É", "😀", "～", "a\nb", "42"]
_WORDS = [
    "bill",
    "bill",
    "bill",
    "late",
    "late",
    "fee",
    "Bill",
    "bill,",
    "the",
    "The",
    *_EDGE_CASE_WORDS,
]
_BAD_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "7",
    '"c"',
    '[{"id": 1, "agentcustind": "c"}]',
    '{"id": 1, "chattext": "cut',
    '{"id": "1", "chattext": "bill", "agentcustind": "c"}',
    '{"id": 1.0, "chattext": "bill", "agentcustind": "c"}',
    '{"id": 1e2, "chattext": "bill", "agentcustind": "c"}',
    '{"id": 9223372036854775808, "chattext": "bill", "agentcustind": "c"}',
    '{"id": 1, "chattext": 5, "agentcustind": "c"}',
    '{"id": 1, "chattext": ["bill"], "agentcustind": "c"}',
    '{"id": 1, "chattext": "bill", "agentcustind": true}',
    '{"id": 1, "chattext": "bill", "agentcustind": "c"} x',
    '{"id": 1, "chattext": "bill", "agentcustind": "c"}]',
    '{"id": 1, "chattext": "bill", "agentcustind": "c"},{}',
    '{"id": 1, "chattext": "bill", "agentcustind": "c",}',
    '{"id": 1, "chattext": "bill", "agentcustind": "c", "x": NaN}',
    "{'id': 1, 'agentcustind': 'c'}",
    '\n {"ID": 1, "Chattext": "bill", "agentcustind": "\\u0063"} \t',
    "{}",
]


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write three Parquet files per table under ``data_dir``. Tables missing from ``tables`` are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        path = Path(get_table_path(str(data_dir), name))
        path.mkdir(parents=True)
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        for part in range(3):
            pq.write_table(
                pa.Table.from_pylist(rows[part::3], to_arrow_schema(schema)),
                path / f"part-{part}.parquet",
            )
    return str(data_dir)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    files = _generate_insurance_files(rng)
    listed_paths = [*rng.sample(sorted(files), len(files) - 4), "/in/empty.csv"]
    tables = {
        "insurance_lines": _to_line_rows(rng, files),
        "insurance_files": [
            (
                path,
                rng.choice(["north", "North", None]),
                datetime(2019, 10, rng.randint(1, 4), 23, 59),
            )
            for path in listed_paths
        ],
        "insurance_archive": _generate_archive_rows(rng),
        "cust_state_lines": _to_line_rows(rng, _generate_master_files(rng)),
        "chat_records": _generate_chat_records(rng),
        "chat_word_history": [
            (rng.choice([1, 2, 9, None]), rng.choice([*_WORDS, None]))
            for _ in range(150)
        ],
        "stopwords": [("the",), ("the",), (None,), ("Fee ",), ("unused",), ("É",)],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _to_line_rows(rng: random.Random, files: dict[str, list[str]]) -> list[tuple]:
    rows = []
    for path, lines in files.items():
        line_no = rng.choice([-70_000, 0, 2**40])
        for line in lines:
            line_no += rng.choice([1, 1, 2, 40_000])
            rows.append((path, line_no, line))
    return rows


def _generate_insurance_line(rng: random.Random) -> str:
    fields = [
        rng.choice(_BAD_FIELDS if rng.random() < 0.03 else pool)
        for pool in _CLEAN_FIELDS
    ]
    line = ",".join(fields)
    quoted_name = rng.choice(['"a,b"', '"a,""b"""', '"a,b', '"a,b"c', 'a"b,c"', '","'])
    malformed_lines = [
        ",".join(fields[: rng.randint(1, 9)]),
        ",".join([*fields[:5], quoted_name, *fields[6:]]),
        "~".join(fields),
        line + rng.choice([",", ",,,", ",x", ", "]),
        rng.choice(
            [
                "",
                " \t",
                " ",
                ",,,,,,,,,",
                "footer count is 3",
                "footer count is 3 ",
                HEADER,
            ]
        ),
    ]
    return rng.choice(malformed_lines) if rng.random() < 0.25 else line


def _generate_insurance_files(rng: random.Random) -> dict[str, list[str]]:
    line_pool = [_generate_insurance_line(rng) for _ in range(400)]
    files = {}
    for file_no in range(40):
        body = rng.choices(line_pool, k=rng.choice([0, 1, 5, 40]))
        header = rng.choice(
            [[HEADER], [HEADER], [rng.choice(_HEADER_VARIANTS)], [], [""]]
        )
        footer = f"footer count is {max(len(body) + rng.choice([0, 0, 1, -1]), 0):03}"
        trailing_lines = rng.choice(
            [[footer], [footer], [], [footer, ""], [footer, *header, *header]]
        )
        file_name = rng.choice(
            ["feed.csv", "feed.csv.retry.csv", "007.csv", "día 1=x%.txt", ".csv"]
        )
        files[f"/in/{file_no}/{file_name}"] = header + body + trailing_lines
    for file_no, lines in enumerate(rng.choices(list(files.values()), k=12)):
        files[f"/again/{file_no}.csv"] = rng.choice(
            [lines, rng.sample(lines, len(lines)), lines + lines[-1:]]
        )
    return files


def _generate_archive_rows(rng: random.Random) -> list[tuple]:
    dates = [
        "2018-12-31",
        "2019-01-01",
        "2019-01-09",
        "2019-03-01",
        "2019-10-02",
        "2021-01-01",
    ]
    pools = [
        [1, 1, 12, 7, -1, 100],
        [23, 3, 1],
        list(map(date.fromisoformat, dates)),
        ["AA", "AA", "BB", "aa", ""],
        ["S", "NULL", "\\N", " padded ", "#1"],
        [*_NAMES, "", "a,b", "line\nbreak", "cr\r\nlf\r", "tab\t", "back\\"],
        [*_URLS, ""],
        [1, 2, 3, 404, 2**63 - 1],
        ["Personal", "Retiree", ""],
        ["Yes", "No"],
    ]
    rows = [
        tuple(None if rng.random() < 0.08 else rng.choice(pool) for pool in pools)
        for _ in range(500)
    ]
    chained_rows = [(500 + i, 501 + i, *rows[i][2:]) for i in range(30)]
    isolated_rows = [
        (900, None, *[None] * 8),
        (None, 901, *[None] * 8),
        (902, 902, *[None] * 8),
        (None,) * 10,
    ]
    return rows + rows[:40] + chained_rows + isolated_rows


def _generate_master_files(rng: random.Random) -> dict[str, list[str]]:
    edge_case_ids = [
        "1",
        "2",
        "+2",
        "003",
        "4",
        "5",
        "6",
        "07",
        "-8",
        "x9",
        " 1",
        str(2**63 - 1),
        str(2**63),
    ]
    pools = [
        [*map(str, range(1, 60)), *edge_case_ids],
        ["Ann", "ANN", "Anne", "Änn", "An", "😀nn"],
        ["Lee", "Lee", "Le", "Eel"],
        ["40", "40", "41.5", "unknown", "-3", "40."],
        ["Cook", "Cook", "cook", "Pilot"],
    ]

    def generate_customer_line() -> str:
        fields = ["" if rng.random() < 0.03 else rng.choice(pool) for pool in pools]
        return ",".join(fields[: rng.choice([5] * 12 + [1, 2, 4])]) + rng.choice(
            [""] * 10 + [",", ",extra"]
        )

    other_lines = [
        "AA,Alpha",
        "AA,Alpha",
        "BB,Beta",
        "BB,Bêta",
        "CC,",
        ",Nameless",
        "DD,Alpha,,,,x",
        ",,,",
        "",
        " ",
    ]
    return {
        f"/master/{name}.csv": [generate_customer_line() for _ in range(60)]
        + rng.sample(other_lines, 6)
        for name in ("B", "a", "é")
    }


def _generate_chat_records(rng: random.Random) -> list[tuple]:
    def generate_payload() -> str | None:
        if rng.random() < 0.15:
            return rng.choice(_BAD_PAYLOADS)
        fields = {
            "id": rng.choice([1, 1, 2, 3, -4, 2**63 - 1, None]),
            "chattext": rng.choice(
                [
                    None,
                    " ".join(["surge"] * 9),
                    *[" ".join(rng.choices(_WORDS, k=7))] * 30,
                ]
            ),
            "agentcustind": rng.choice(["c", "c", "c", "a", "a", "C", "", None]),
            "device": {"id": "x"},
        }
        return json.dumps(
            dict(rng.sample(list(fields.items()), rng.choice([3, 4, 4]))),
            indent=rng.choice([None, 1]),
        )

    def generate_sent_at() -> datetime | None:
        # The dates span a daylight saving time gap in the test session's time zone and are not all consecutive.
        start = datetime(2019, 3, rng.choice([9, 10, 10, 11, 13, 18]))
        delta = timedelta(
            minutes=30 * rng.randint(0, 12),
            microseconds=rng.choice([0, 0, 0, 1, 600_000_000]),
        )
        return None if rng.random() < 0.05 else start + delta

    messages = [(generate_sent_at(), generate_payload()) for _ in range(700)]
    offsets = {0: -100_000, 1: 2**40, 5: 0}
    records = [(9, 7, None, None)]
    for message in messages + rng.choices(messages, k=80):
        partition = rng.choice(list(offsets))
        offsets[partition] += rng.choice([1, 1, 1, 2, 9_000])
        records.append((partition, offsets[partition], *message))
    return records
