"""Check spelling variants against a brute-force pairwise comparison. All spellings are synthetic."""

import random
from collections import Counter
from os.path import commonprefix

import pytest

from namesift.operators.joins import BROADCAST_LIMIT_SETTING
from namesift.operators.spelling import BLOCK_LENGTH, spelling_variant_roots
from namesift.sources.tables import read_table
from tests import naive
from tests.support import assert_same_rows, create_people_df, read_rows


def is_one_edit_apart(a, b):
    if a == b or abs(len(a) - len(b)) > 1 or min(len(a), len(b)) < 4:
        return False
    prefix_length = len(commonprefix([a, b]))
    return (
        a[prefix_length + (len(a) >= len(b)) :]
        == b[prefix_length + (len(b) >= len(a)) :]
    )


def trace_spellings_brute_force(last_names):
    counts = Counter(
        naive.trim(name).lower() for name in last_names if naive.trim(name)
    )
    ranked_candidates = sorted(
        (s for s in counts if counts[s] > 1), key=lambda s: (-counts[s], s)
    )
    parents = {
        s: next(
            (
                p
                for p in ranked_candidates
                if counts[p] >= 2 * n and is_one_edit_apart(s, p)
            ),
            None,
        )
        for s, n in counts.items()
    }
    for spelling, n in counts.items():
        root, depth = spelling, 0
        while parents[root]:
            root, depth = parents[root], depth + 1
        yield spelling, n, parents[spelling], root, depth


def assert_traced_correctly(spark, last_names):
    expected = list(trace_spellings_brute_force(last_names))
    people_df = create_people_df(spark, [("Ida", None, name) for name in last_names])
    assert_same_rows(spelling_variant_roots(people_df), expected)
    return expected


@pytest.mark.parametrize("broadcast_limit", [2**26, -1])
def test_matches_brute_force_on_many_similar_spellings(spark, setting, broadcast_limit):
    setting(BROADCAST_LIMIT_SETTING, broadcast_limit)
    rng = random.Random(3)
    names = [None, "", " ", " ABAB\t"]
    for _ in range(500):
        spelling = "".join(rng.choices("ab\U00020000", k=rng.randint(2, 7)))
        names += [spelling] * min(int(rng.paretovariate(0.8)), 300)
    assert_traced_correctly(spark, names)


def test_resolves_long_variant_chain_to_root(spark):
    names = [name for step in range(11) for name in ["velt" + "a" * step] * 2**step]
    assert max(depth for *_, depth in assert_traced_correctly(spark, names)) == 10


def test_finds_edits_on_both_sides_of_block_boundaries(spark):
    base_name = "".join(random.Random(5).choices("abcdefgh", k=2 * BLOCK_LENGTH))
    names = [base_name, base_name, "x" + base_name[1:-1] + "x"]
    for position in (
        0,
        BLOCK_LENGTH - 2,
        BLOCK_LENGTH - 1,
        BLOCK_LENGTH,
        BLOCK_LENGTH + 1,
        2 * BLOCK_LENGTH - 1,
        2 * BLOCK_LENGTH,
    ):
        prefix = base_name[:position]
        suffix = base_name[position:]
        names += [prefix + "x" + suffix, prefix + "y" + suffix[1:], prefix + suffix[1:]]
    assert sum(depth for *_, depth in assert_traced_correctly(spark, names)) >= 18


def test_matches_long_variants_sharing_only_prefix_or_suffix(spark):
    rng, names = random.Random(6), []
    for length in (2 * BLOCK_LENGTH, 2 * BLOCK_LENGTH + 1, 5 * BLOCK_LENGTH):
        for truncate in (lambda text: text[1:], lambda text: text[:-1]):
            base_name, unrelated_name = (
                "".join(rng.choices("abcdefgh", k=length)) for _ in range(2)
            )
            names += [base_name, base_name, truncate(base_name), unrelated_name]
    assert sum(depth for *_, depth in assert_traced_correctly(spark, names)) == 6


def test_matches_brute_force_on_sample_data(spark, sample_dir):
    last_names = [person["last_name"] for person in read_rows(sample_dir, "people")]
    roots_df = spelling_variant_roots(read_table(spark, sample_dir, "people"))
    assert_same_rows(roots_df, list(trace_spellings_brute_force(last_names)))
