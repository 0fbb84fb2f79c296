"""Tests for duplicate registration detection and the master register. All people are fictional."""

import math
import random
from collections import Counter, defaultdict

from namesift.jobs.consolidation import consolidate_people
from namesift.operators.joins import BROADCAST_LIMIT_SETTING
from namesift.operators.registrations import repeated_registrations
from tests.support import (
    assert_same_rows,
    timestamp_at,
    create_df,
    create_people_df,
    collect_rows,
)

# Pairs of (name parts, index of the original registration or None if not a duplicate).
REGISTRATION_CASES = [
    (("Ida", "Mae", "Velt"), None),
    ((" IDA", "m.", "velt"), 0),
    (("Ida", "N/A", "Velt"), 0),
    (("Tam", "Mae", "Ro"), None),
    (("Tam", "Monika", "Ro"), None),
    (("Tam", "M.", "Ro"), None),
    (("Oren", "A.", "Osk"), None),
    (("Oren", "B.", "Osk"), None),
    (("Oren", "", "Osk"), None),
    (("Mira", "Mathilde", "Talbik"), None),
    (("Mira", "Matilde", "Talbik"), 9),
    (("Mira", "Mahtilde", "Talbik"), 9),
    (("Pia", "Jan", "Lund"), None),
    (("Pia", "Jon", "Lund"), None),
    (("Unknown", None, "Unknown"), None),
    (("Unknown", None, "Unknown"), None),
]


def get_original_ids(people_df, **kwargs) -> dict[int, int]:
    return dict(
        collect_rows(
            repeated_registrations(people_df, **kwargs)["person_id", "original_id"]
        )
    )


def test_matching_requires_compatible_middle_names_and_ignores_placeholders(
    spark, setting
):
    setting(BROADCAST_LIMIT_SETTING, -1)
    expected = {
        i: original_id
        for i, (_, original_id) in enumerate(REGISTRATION_CASES)
        if original_id is not None
    }
    assert (
        get_original_ids(
            create_people_df(spark, [names for names, _ in REGISTRATION_CASES])
        )
        == expected
    )


def test_detects_injected_duplicates_with_high_precision_despite_name_collisions(spark):
    rng = random.Random(0)

    def draw_name(prefix: str) -> str:
        return f"{prefix}{int(1000 ** rng.random())}"

    people = [
        (i, draw_name("First"), None, draw_name("Last"), rng.randrange(80), 1)
        for i in range(9000)
    ]
    injected = {
        9000 + n: original for n, original in enumerate(rng.sample(range(9000), 500))
    }
    people += [
        (person_id, *people[original][1:]) for person_id, original in injected.items()
    ]
    people_df = create_df(spark, "people", people)

    # Allow 0.02 expected chance matches, given others' first name, last name and age frequencies.
    counts = [Counter(person[i] for person in people) for i in (1, 3, 4)]
    ids_by_key, expected = defaultdict(list), {}
    for person_id, first, _, last, age, _ in people:
        ids_by_key[first, last, age].append(person_id)
    for key, ids in ids_by_key.items():
        other_counts = (
            count[value] - len(ids) for count, value in zip(counts, key, strict=True)
        )
        if math.prod(other_counts) / len(people) ** 2 <= 0.02:
            expected |= dict.fromkeys(ids[1:], ids[0])

    matches_df = repeated_registrations(people_df)
    confident = dict(
        collect_rows(matches_df.filter("not is_doubtful")["person_id", "original_id"])
    )
    unfiltered = get_original_ids(people_df, max_chance=math.inf)
    assert confident == expected and unfiltered.keys() >= injected.keys()
    assert len(confident.items() & injected.items()) > 0.95 * len(confident)
    assert len(unfiltered.keys() - injected) > 5 * len(confident.keys() - injected)
    all_matches = [
        (person_id, ids[0]) for ids in ids_by_key.values() for person_id in ids[1:]
    ]
    assert_same_rows(matches_df["person_id", "original_id"], all_matches)
    assert get_original_ids(people_df, max_chance=0.02) == expected


def make_distinct_people(num_pairs: int) -> list[tuple]:
    """Return distinct people who increase the frequency of the names Ida and Velt."""
    return [
        p
        for n in range(num_pairs)
        for p in (("Ida", None, f"Osk{n}"), (f"Tam{n}", None, "Velt"))
    ]


def test_duplicates_are_detected_and_merged_among_many_unrelated_people(
    spark, tmp_path
):
    records_df = create_df(
        spark, "name_records", [(1, "Ida", 1, 1, None, timestamp_at())]
    )
    for num_pairs in (0, 1000):
        people_df = create_people_df(
            spark, [("Ida", None, "Velt")] * 2 + make_distinct_people(num_pairs)
        )
        assert get_original_ids(people_df) == {1: 0}
        assert repeated_registrations(people_df).first().is_doubtful == (num_pairs > 0)
        register_df = consolidate_people(people_df, records_df, str(tmp_path)).register
        merged_df = register_df.filter("accounts_n > 1")[
            "master_id", "accounts_n", "records_n"
        ]
        assert_same_rows(merged_df, [(0, 2, 1)])


def test_match_is_doubtful_if_original_is_not_distinctive(spark):
    people_df = create_people_df(
        spark,
        [("Ida", None, "Velt"), ("Ida", "Mae", "Velt"), *make_distinct_people(50)],
    )
    [match] = repeated_registrations(people_df).collect()
    assert (match.original_id, match.chance_namesakes, match.is_doubtful) == (
        0,
        0,
        True,
    )


def test_master_register_uses_most_complete_name_and_deduplicates_records(
    spark, tmp_path
):
    parts = [("IDA", "M.", " Velt"), ("Ida", "M.", "VELT"), ("Ida\t", "Mae", "velt")]
    people_df = create_people_df(spark, [*parts, ("Unknown", "-", "Osk")])
    rows = [(1, "Ida", 0), (2, None, 2), (2, None, 2), (3, "#", None), (4, "#", 99)]
    records_df = create_df(
        spark, "name_records", [(*row, 1, None, timestamp_at()) for row in rows]
    )
    for _ in range(2):
        result = consolidate_people(people_df, records_df, str(tmp_path))
    assert_same_rows(
        result.register,
        [(0, "Ida", "Mae", "Velt", 40, 3, 2, 1), (3, None, None, "Osk", 40, 1, 0, 0)],
    )
    assert_same_rows(result.accounts, [(0, 0), (1, 0), (2, 0), (3, 3)])
    master_ids_df = result.records.select("record_id", "master_id")
    assert_same_rows(master_ids_df, [(1, 0), (2, 0), (3, None), (4, None)])
