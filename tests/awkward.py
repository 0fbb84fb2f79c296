"""Small edge-case tables covering nulls, duplicates, ties, hot keys and unusual text.

All names, lines and messages are synthetic, and many are intentionally malformed.
"""

from __future__ import annotations

import json
import random
from datetime import UTC, datetime, timedelta
from functools import cache

from tests.support import timestamp_at

EDGE_CASE_NAMES = (
    *(
        None,
        "",
        " ",
        "\t\x0b\x0c\r\n",
        "\xa0",
        "\u3000",
        "\u200b",
        "\x00",
        "\x01Ida",
        "Ida \x85",
    ),
    *(
        " \t\nIda\x0b\x0c\r",
        "Ida\tLi",
        "Ida  Li",
        "Ida\nLi",
        "Ida\u2028",
        "\ufeffIda\xadLi\x7f",
    ),
    *(
        "X",
        " X ",
        "Li",
        "@",
        "7",
        ".",
        "..",
        ",",
        "-",
        "'",
        "a_b",
        "a#1",
        "[x]",
        "a\\b",
        "x^y",
    ),
    *(
        "Ольга",
        "王Ольга",
        "王",
        "王芳",
        "김민수",
        "\U00020000",
        "\U00020000\U00020000",
        "ليلى",
    ),
    *(
        "Ida٣",
        "Ida²",
        "Ida\U0001d7d8",
        "Ida\U00016ac0",
        "Idа Li",
        "Ida Ольга",
        "Zoëя王ل",
        "Я#",
    ),
    *("Oльга", "Cоpa", "Сора", "Tаm Ro", "Pаx"),
    *("ΟΔΟΣ", "οδος", "İdris", "Søren", "ŸVES", "ǅem", "ſr. Li", "王\u9fff\U00031350"),
    *("Zoe\u0308", "e\u200b\u0301", "\u1112\u1161"),
    *(
        "D’Arcy–Li",
        "O'Ne'il-a-b",
        "Li, Ida~",
        ", Ida",
        "Li,",
        "van Li , Ida Mae, Jr.",
        "a`b",
    ),
    *(
        "  PROF.Li",
        "Dr Li",
        "Li Jr.",
        "Mrs. Ida Q. van Li",
        "mr.",
        "Dr.Dr. Li",
        "J.R. Li",
    ),
    *(
        "x" * 50,
        "x" * 51,
        f" {'x' * 50}\n",
        "王1@.." + "x" * 46,
        "Dr. Vel--TARN77",
        "ab " * 3000,
    ),
)
PLAIN_NAMES = (
    "Ida Velt",
    "Oren Talbik",
    "ida velt",
    "Mira Osk",
    "Unknown",
    "UNKNOWN ",
    "Tam Ro",
)

FIRST_NAMES = (
    "Ida",
    "Ida",
    "Oren",
    "Mira",
    "Tam",
    " ida",
    "ΟΔΟΣ",
    "王",
    "Ida Mae",
    "",
    None,
)
MIDDLE_NAMES = (
    *(
        None,
        None,
        "",
        " ",
        "M",
        "M.",
        "M.",
        " M.",
        "..",
        "0.",
        "M.J.",
        "J.",
        "\U00020000.",
        "\n.",
    ),
    *("Mae", "Mae", "Milo", "mae", "Jo", "J. Mae", "de la", "\U00020000王"),
)
LAST_NAMES = (
    "Velt",
    "Velt",
    "Velt",
    "VELT ",
    "Veld",
    "Veldt",
    "Talbik",
    "Talbic",
    "Osk",
    "",
    None,
)

LINES = (
    *(None, "", "\r", "\r\r", " ", "FirstName,MiddleName,LastName,Age"),
    *(
        "FirstName,MiddleName,LastName,Age\r",
        '"FirstName","MiddleName","LastName","Age"',
    ),
    *(
        "Ida,M.,Velt,40",
        "Ida,,Velt,40\r",
        ",,,",
        '"","","",""',
        " Ida , M.,Velt,",
        "王,,芳,-0",
    ),
    *(
        '"Ida, Jr.","M.","Ve""lt","007"',
        '"""",a,b,1',
        '"""""",a,b,1',
        '",",",",",",1',
        "a\rb,,c,1",
    ),
    *(
        "Ida,Velt,40",
        "Ida,M.,Velt,40,",
        "Ida;M.;Velt;40",
        '"Ida,M.,Velt,40',
        'I"da,M.,Velt,40',
    ),
    *(
        '"Ida"x,M.,Velt,40',
        ' "Ida",M.,Velt,40',
        '""",a,b,1',
        '"a","b","c"',
        '"a","b","c","1",""',
    ),
    *(
        "a,b,c, 40",
        "a,b,c,+4",
        "a,b,c,4.0",
        "a,b,c,-",
        "a,b,c,٤٠",
        "a,b,c,40\r\r",
        "a,b,c,40\n",
    ),
    *(
        "a,b,c," + "9" * 18,
        "a,b,c,-" + "9" * 18,
        "a,b,c," + "9" * 19,
        f'"{'a""' * 9000}",b,c,1',
    ),
)

PAYLOADS = (
    *(
        None,
        "",
        " ",
        "null",
        "7",
        '"Ida"',
        "[]",
        '[{"name": "Ida"}]',
        "no luck",
        '{"name": "Id',
    ),
    *(
        '{"name": "Ida"} x',
        '{"name": "Ida"}{}',
        '{"name": "Ida"},{}',
        "{}]",
        "{'name': 'Ida'}",
    ),
    *(
        "{}",
        ' {"name": " Ida "}\n',
        '{"Name": "Ida"}',
        '{"name": null}',
        '{"name": "7"}',
    ),
    *(
        '{"name": 7}',
        '{"name": 0.5}',
        '{"name": false}',
        '{"name": ["Ida"]}',
        '{"name": {}}',
    ),
    *(
        '{"name": "true"}',
        '{"name": "{}"}',
        '{"client": {"name": "kiosk"}}',
        '{"name": 01}',
    ),
    *(
        '{"v": 1, "v": 2, "name": "Ida"}',
        '{"name": {"a": 1, "a": 2}}',
        '{"x": "\\q", "name": "a"}',
    ),
    *(json.dumps({"form": "signup", "name": name}) for name in EDGE_CASE_NAMES),
)

SOURCES = (
    (1, "north-web", "north", "web", None, 1),
    (2, "north-desk", "north", "counter", 8, 2),
    (3, "south-web", "south", "web", 2, None),
    (4, "no-market", None, "web", 50, 99),
    (5, "no-channel", "North", None, None, 2),
    (6, "silent", "west", "mobile", 30, 1),
)
SOURCE_IDS = (1, 1, 1, 1, 2, 2, 3, 4, 5, 77, None)

PROFILES = (
    (1, "strict", 20, 1, 9, 9, 4, 9, 3, 0, 4, 10, 1, 4, 9),
    (2, "lenient", 5, 0, 1, 2, 0, 1, 3, 3, 1, 100, 2, 3, 6),
    (3, "limits out of order", 1, 1, 1, 1, 1, 1, 1, 1, 9, 3, 0, 5, 2),
)

NUM_RECORDS = 900


@cache
def tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    records = _generate_records(rng)
    return {
        "name_records": _shuffle_with_duplicates(rng, records),
        "people": _generate_people(rng),
        "name_corrections": _shuffle_with_duplicates(rng, _generate_corrections(rng)),
        "name_reviews": _generate_reviews(rng, records),
        "person_lines": [
            (i, f"file-{i % 3}.csv", i, text) for i, text in enumerate(LINES * 2)
        ],
        "name_messages": _shuffle_with_duplicates(
            rng,
            [
                (i, rng.choice(SOURCE_IDS), text, timestamp_at(hours=i))
                for i, text in enumerate(PAYLOADS)
            ],
        ),
        "name_sources": list(SOURCES),
        "score_profiles": list(PROFILES),
        "customer": [("Customer#1",), (None,)],
        "supplier": [(None,)],
    }


def _shuffle_with_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    """Return the rows in random order, with some duplicates and one heavily repeated hot key."""
    with_duplicates = (
        rows + rng.choices(rows, k=len(rows) // 10) + [rows[1]] * (len(rows) // 3)
    )
    return rng.sample(with_duplicates, len(with_duplicates))


def _generate_records(rng: random.Random) -> list[tuple]:
    edge_case_timestamps = (
        None,
        datetime(1970, 1, 1, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 500_000, tzinfo=UTC),
        timestamp_at(days=9000),
        timestamp_at(days=31, microseconds=-1),
    )
    records = []
    for record_id in range(NUM_RECORDS):
        if record_id < 2 * len(EDGE_CASE_NAMES):
            name = EDGE_CASE_NAMES[record_id % len(EDGE_CASE_NAMES)]
        else:
            padded_name = "Ida " + "l" * int(rng.paretovariate(1.2) * 3)
            name = rng.choice(
                [*PLAIN_NAMES, padded_name, padded_name, "N/A", f"#{record_id % 40}"]
            )
        day = rng.choice([*range(45), 31, 31, 100])
        received_at = timestamp_at(days=day, hours=rng.choice([0, 0, 23]))
        # Five-minute steps put many records at, or a microsecond from, the burst gap threshold.
        entered_at = timestamp_at(
            minutes=5 * rng.randrange(60), microseconds=rng.choice([0, 0, 1])
        )
        entered_at = rng.choice(
            [entered_at] * 5 + [received_at] * 3 + [rng.choice(edge_case_timestamps)]
        )
        person_id = rng.choice(
            [1, 1, 2, 3, rng.randrange(500), rng.randrange(500), None]
        )
        records.append(
            (
                record_id,
                name,
                person_id,
                rng.choice(SOURCE_IDS),
                entered_at,
                received_at,
            )
        )
    return records


def _generate_people(rng: random.Random) -> list[tuple]:
    people = []
    for person_id in range(450):
        first, middle, last = map(rng.choice, (FIRST_NAMES, MIDDLE_NAMES, LAST_NAMES))
        if person_id % 60 == 0:
            first, last = last, first
        elif person_id % 23 == 0:
            first = "Ida" + "a" * int(rng.paretovariate(1) * 4)
        elif person_id % 29 == 0:
            last = rng.choice(EDGE_CASE_NAMES[:-1])
        age = rng.choice([40] * 8 + [None, -1, 0, 9, 119, 120, 2**40])
        people.append((person_id, first, middle, last, age, rng.choice(SOURCE_IDS)))
    return rng.sample(people, len(people))


def _generate_corrections(rng: random.Random) -> list[tuple]:
    return [
        (
            correction_id,
            rng.choice([5, rng.randrange(200), rng.randrange(NUM_RECORDS + 100)]),
            rng.choice(["set"] * 5 + ["erase", "erase", "SET", "hold", None]),
            rng.choice([rng.choice(PLAIN_NAMES), rng.choice(EDGE_CASE_NAMES), None]),
            timestamp_at(days=rng.randrange(3)),
            timestamp_at(days=rng.randrange(9)),
        )
        for correction_id in range(450)
    ]


def _generate_reviews(rng: random.Random, records: list[tuple]) -> list[tuple]:
    epsilon = timedelta(microseconds=1)
    deadline = timedelta(hours=72)
    delays = (
        -epsilon,
        timedelta(0),
        timedelta(hours=1),
        deadline,
        deadline,
        deadline + epsilon,
    )
    reviews = []
    for review_id in range(500):
        record_id = rng.choice([1, rng.randrange(200), rng.randrange(NUM_RECORDS + 50)])
        verdict = rng.choice(
            ["valid", "valid", "invalid", "invalid", "unsure", "Valid", None]
        )
        reviewed_at = records[record_id % NUM_RECORDS][-1] + rng.choice(delays)
        reviews.append(
            (review_id, record_id, rng.choice([1, 2, 3, None]), verdict, reviewed_at)
        )
    return rng.sample(reviews, len(reviews))
