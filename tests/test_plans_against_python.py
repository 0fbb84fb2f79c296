"""Check reports against row-by-row Python reference implementations that are independent of SQL."""

import math
import re
import statistics
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import accumulate, combinations, pairwise
from types import SimpleNamespace

import pytest

from namesift.plans.catalog import all_plans
from namesift.sources.schemas import TABLE_SCHEMAS
from tests import naive
from tests.naive import category, features, score, trim
from tests.support import assert_same_rows, read_rows

EXPECTED = {}

METRICS = {
    "null_count": "is_null",
    "empty_count": "is_empty",
    "chinese_count": "has_chinese",
    "arabic_count": "has_arabic",
    "cyrillic_count": "has_cyrillic",
    "with_periods": "period_count",
    "with_hyphens": "hyphen_count",
    "with_apostrophes": "apostrophe_count",
    "with_titles": "has_title",
    "with_digits": "has_digits",
    "with_special": "has_special_chars",
    "with_accents": "has_accents",
    "purely_alpha": "is_purely_alphabetic",
}
PARTS = ("first_name", "middle_name", "last_name")


def expectation(function):
    EXPECTED[function.__name__] = function
    return function


def load(data_dir):
    """Load tables as row lists, adding deduplicated `records` and `labelled` with `is_invalid`."""
    tables = {name: read_rows(data_dir, name) for name in TABLE_SCHEMAS}
    t = SimpleNamespace(
        **{k: [SimpleNamespace(**row) for row in v] for k, v in tables.items()}
    )
    t.rows, t.records = t.name_records, list(
        {r.record_id: r for r in t.name_records}.values()
    )
    unknown_source = SimpleNamespace(**dict.fromkeys(tables["name_sources"][0]))
    t.source = defaultdict(
        lambda: unknown_source, {s.source_id: s for s in t.name_sources}
    )
    labels = naive.labels(tables["name_reviews"])
    t.labelled = [r for r in t.records if r.record_id in labels]
    for record in t.labelled:
        record.is_invalid = labels[record.record_id] == "invalid"
    return t


def group_rows(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups.items()


def key(name):
    return (trim(name) or "").lower()


def words(name):
    return set(re.findall(r"[^\t-\r ]+", name or ""))


def safe_divide(numerator, denominator):
    return numerator / denominator if denominator else None


def compute_metric_counts(names):
    feature_rows = [features(name) for name in names]
    return {
        metric: sum(bool(row[f]) for row in feature_rows)
        for metric, f in METRICS.items()
    }


def is_initial(name):
    return name is not None and name[1:] == "."


def length(name):
    return None if name is None else len(name)


def compute_length_bounds(people):
    lengths = (
        [len(n) for p in people if (n := vars(p)[part]) is not None]
        for part in PARTS[::2]
    )
    return [
        statistics.fmean(v) + 2 * statistics.stdev(v) if v[1:] else None
        for v in lengths
    ]


def is_outlier(person, bounds):
    pairs = zip((person.first_name, person.last_name), bounds, strict=True)
    return any(
        name and bound is not None and len(name) > bound for name, bound in pairs
    )


def percentile(lengths, percent):
    return sorted(lengths)[math.ceil(len(lengths) * percent / 100) - 1]


@expectation
def quality_profile_by_source(t):
    overall = compute_metric_counts(r.name for r in t.rows)
    for source_id, rows in group_rows(t.rows, lambda r: r.source_id):
        for metric, n in compute_metric_counts(r.name for r in rows).items():
            percentages = 100 * n / len(rows), 100 * overall[metric] / len(t.rows)
            yield source_id, t.source[source_id].source_code, metric, n, len(
                rows
            ), *percentages


@expectation
def part_quality_profile(t):
    for part in PARTS:
        for metric, n in compute_metric_counts(vars(p)[part] for p in t.people).items():
            yield part, metric, n, 100 * n / len(t.people)


@expectation
def flag_overlap(t):
    flags = [features(r.name) for r in t.rows]
    hits = {
        metric: {i for i, row in enumerate(flags) if row[f]}
        for metric, f in METRICS.items()
    }
    for a, b in combinations(sorted(METRICS), 2):
        a_n = len(hits[a])
        b_n = len(hits[b])
        both_n = len(hits[a] & hits[b])
        yield a, b, a_n, b_n, both_n, safe_divide(both_n * len(flags), a_n * b_n)


@expectation
def category_rollup(t):
    grains = {
        "channel": lambda r: (
            t.source[r.source_id].market,
            t.source[r.source_id].channel,
        ),
        "market": lambda r: (t.source[r.source_id].market, None),
        "all": lambda r: (None, None),
    }
    for grain, key_fn in grains.items():
        for group_key, rows in group_rows(t.rows, key_fn):
            scores = [score(r.name) for r in rows]
            counts = Counter(map(category, scores))
            by_category = [counts[c] for c in ("HIGH", "MEDIUM", "LOW", "NORMAL")]
            names = {trim(r.name) for r in rows} - {None, ""}
            yield grain, *group_key, len(rows), *by_category, statistics.fmean(
                scores
            ), len(names)


@expectation
def rule_contributions(t):
    for rule, weight in naive.WEIGHTS.items():
        scores = [score(r.name) for r in t.rows if naive.evaluate_rules(r.name)[rule]]
        decisive_n = sum(
            category(points) != category(points - weight) for points in scores
        )
        yield rule, len(scores), len(scores) * weight, scores.count(weight), decisive_n


@expectation
def configured_scores(t):
    profiles = {p.profile_id: p for p in t.score_profiles}
    for r in t.rows:
        if not (p := profiles.get(t.source[r.source_id].profile_id)):
            yield r.record_id, None, score(r.name), category(score(r.name))
            continue
        flags, name = naive.evaluate_rules(r.name), trim(r.name)
        if name is not None:
            flags["periods"] = name.count(".") > p.max_periods
            flags |= {
                "too_short": len(name) < p.min_length,
                "too_long": len(name) > p.max_length,
            }
        points = sum(vars(p)[f"{rule}_weight"] for rule in flags if flags[rule])
        cutoffs = {
            "HIGH": p.high_from,
            "MEDIUM": p.medium_from,
            "LOW": p.low_from,
            "NORMAL": 0,
        }
        yield r.record_id, p.profile_id, points, next(
            c for c in cutoffs if points >= cutoffs[c]
        )


@expectation
def top_anomalies_by_source(t):
    for source_id, rows in group_rows(t.records, lambda r: r.source_id):
        counts = Counter(trim(r.name) for r in rows if trim(r.name) and score(r.name))
        ranked_names = sorted(
            counts, key=lambda name: (-score(name), -counts[name], name)
        )
        for rank, name in enumerate(ranked_names[:10], 1):
            yield source_id, rank, name, score(name), counts[name]


@expectation
def middle_patterns_by_age(t):
    decades = group_rows(
        t.people, lambda p: p.age // 10 * 10 if p.age in range(120) else None
    )
    for decade, people in decades:
        names = [p.middle_name for p in people]
        n = len(names)
        initial_n = sum(map(is_initial, names))
        null_n = names.count(None)
        yield decade, n, initial_n, n - initial_n - null_n, null_n, 100 * initial_n / n


@expectation
def person_audit(t):
    bounds = compute_length_bounds(t.people)
    for p in t.people:
        parts = [vars(p)[part] for part in PARTS]
        name = " ".join(filter(None, map(trim, parts))) or None
        has_space = any(" " in (part or "") for part in parts) or (
            None if None in parts else False
        )
        points = score(name)
        outlier = is_outlier(p, bounds)
        needs_review = bool(points >= 4 or has_space or outlier)
        yield p.person_id, name, points, category(
            points
        ), has_space, outlier, needs_review


@expectation
def market_length_outliers(t):
    for market, people in group_rows(t.people, lambda p: t.source[p.source_id].market):
        bounds = compute_length_bounds(people)
        for p in people:
            if is_outlier(p, bounds):
                yield p.person_id, market, length(p.first_name), length(
                    p.last_name
                ), *bounds


@expectation
def script_length_fences(t):
    def get_script(row):
        return next(
            (s for s in ("chinese", "arabic", "cyrillic") if row[f"has_{s}"]), "other"
        )

    for script, rows in group_rows(
        (features(r.name) for r in t.rows if trim(r.name)), get_script
    ):
        lengths = [row["name_length"] for row in rows]
        q1, _, q3, _ = quantiles = [percentile(lengths, p) for p in (25, 50, 75, 99)]
        short_n = sum(n < q1 - 1.5 * (q3 - q1) for n in lengths)
        yield script, len(lengths), *quantiles, short_n, sum(
            n > q3 + 1.5 * (q3 - q1) for n in lengths
        )


@expectation
def approx_length_percentiles(t):
    for source_id, rows in group_rows(
        (r for r in t.rows if trim(r.name)), lambda r: r.source_id
    ):
        for pct in (1, 25, 50, 75, 99):
            yield source_id, pct, len(rows), percentile(
                [len(trim(r.name)) for r in rows], pct
            )


@expectation
def best_name_per_person(t):
    for person_id, rows in group_rows(t.records, lambda r: r.person_id):
        best = max(rows, key=lambda r: (-score(r.name), r.received_at, r.record_id))
        names = {trim(r.name) for r in rows} - {None, ""}
        max_score = max(score(r.name) for r in rows)
        if person_id is not None:
            yield person_id, best.record_id, best.name, score(best.name), len(
                rows
            ), len(names), max_score


@expectation
def name_part_mismatches(t):
    people = {p.person_id: p for p in t.people}
    for r in t.records:
        if (
            (p := people.get(r.person_id))
            and key(r.name)
            and key(p.last_name) not in key(r.name)
        ):
            has_first_name = (
                key(p.first_name) in key(r.name) if key(p.first_name) else None
            )
            yield r.record_id, r.person_id, r.name, p.last_name, has_first_name


@expectation
def middle_initial_expansions(t):
    for match_key, people in group_rows(
        t.people, lambda p: (p.first_name, p.last_name, p.age)
    ):
        names = [p.middle_name or "" for p in people if None not in match_key]
        for p in filter(lambda p: is_initial(p.middle_name), people):
            candidates = [
                n for n in names if n[1:] and "." not in n and n[0] == p.middle_name[0]
            ]
            expansion = candidates[0] if len(set(candidates)) == 1 else None
            yield p.person_id, p.middle_name, len(candidates), len(
                set(candidates)
            ), expansion


@expectation
def swapped_name_parts(t):
    people = [p for p in t.people if key(p.first_name) and key(p.last_name)]
    first_freq, last_freq = (
        Counter(key(vars(p)[part]) for p in people) for part in PARTS[::2]
    )
    for p in people:
        a, b = key(p.first_name), key(p.last_name)
        if (
            odds := (first_freq[b] + 1)
            * (last_freq[a] + 1)
            / (first_freq[a] * last_freq[b])
        ) >= 10:
            yield p.person_id, p.first_name, p.last_name, odds


@expectation
def character_census(t):
    names = [trim(r.name) or "" for r in t.rows]
    for character, n in Counter("".join(names)).items():
        flags = features(f"a{character}a")
        checks = {
            c: flags[f"has_{c}"] for c in ("digits", "chinese", "arabic", "cyrillic")
        }
        checks |= {
            "special": flags["has_special_chars"],
            "accents": flags["has_accents"],
        }
        checks |= {
            "punctuation": character in ".-'",
            "alphabetic": flags["is_purely_alphabetic"],
        }
        char_class = next((c for c in checks if checks[c]), "unchecked")
        yield ord(character), n, sum(character in name for name in names), char_class


@expectation
def mixed_script_words(t):
    for word, n in Counter(word for r in t.records for word in words(r.name)).items():
        flags = features(word)
        scripts = [s for s in ("arabic", "chinese", "cyrillic") if flags[f"has_{s}"]]
        scripts += ["latin"] * bool(flags["has_accents"] or re.search("[A-Za-z]", word))
        if scripts[1:]:
            yield word, "+".join(scripts), n


@expectation
def daily_quality_trend(t):
    days = group_rows(
        (r for r in t.records if r.entered_at), lambda r: r.entered_at.date()
    )
    suspect_flags = {day: [score(r.name) >= 4 for r in rows] for day, rows in days}
    for day, flags in suspect_flags.items():
        window = [
            flag
            for lag in range(7)
            for flag in suspect_flags.get(day - timedelta(lag), [])
        ]
        yield day, len(flags), sum(flags), *(
            100 * statistics.fmean(f) for f in (flags, window)
        )


@expectation
def length_drift_by_source(t):
    non_null = (r for r in t.records if None not in (r.source_id, r.name))
    months = group_rows(
        non_null, lambda r: (r.source_id, r.received_at.date().replace(day=1))
    )
    lengths = {
        group_key: [len(trim(r.name)) for r in rows] for group_key, rows in months
    }
    for (source_id, month), current in lengths.items():
        if previous := lengths.get((source_id, (month - timedelta(1)).replace(day=1))):
            cdfs = (
                [
                    statistics.fmean(n <= bound for n in sample)
                    for sample in (current, previous)
                ]
                for bound in {*current, *previous}
            )
            yield source_id, month, len(current), len(previous), max(
                abs(a - b) for a, b in cdfs
            )


@expectation
def truncated_name_rates(t):
    for source in filter(lambda s: s.max_name_length is not None, t.name_sources):
        limit = source.max_name_length
        names = [r.name for r in t.records if r.source_id == source.source_id]
        names = [name for name in names if name is not None]
        at_limit = [score(name) for name in names if len(name) == limit]
        counts = (
            len(names),
            len(at_limit),
            sum(len(name) > limit for name in names),
            at_limit.count(0),
        )
        yield source.source_id, limit, *counts, safe_divide(
            100 * len(at_limit), len(names)
        )


@expectation
def review_worklist(t):
    excluded_names = {trim(r.name) for r in t.labelled} | {None, ""}
    worklist = [
        (name, score(name), len(rows), len({r.source_id for r in rows} - {None}))
        for name, rows in group_rows(t.records, lambda r: trim(r.name))
        if name not in excluded_names and score(name) >= 4
    ]
    worklist.sort(key=lambda entry: (-entry[1], -entry[2], entry[0]))
    for i, running_total in enumerate(accumulate(entry[2] for entry in worklist)):
        yield *worklist[i], i + 1, running_total


@expectation
def score_threshold_accuracy(t):
    for threshold in range(1, 14):
        confusion = Counter(
            (score(r.name) >= threshold, r.is_invalid) for r in t.labelled
        )
        tp = confusion[True, True]
        fp = confusion[True, False]
        fn = confusion[False, True]
        precision_recall = safe_divide(tp, tp + fp), safe_divide(tp, tp + fn)
        yield threshold, tp, fp, fn, confusion[False, False], *precision_recall


@expectation
def correction_outcomes(t):
    corrections = sorted(
        t.name_corrections, key=lambda c: (c.corrected_at, c.correction_id)
    )
    latest = {c.record_id: c for c in corrections if c.change_kind in ("set", "erase")}
    old = {r.record_id: score(r.name) for r in t.records}
    new = {i: score(c.new_name) for i, c in latest.items() if c.change_kind == "set"}

    def get_transition(record_id):
        return tuple(
            category(s[record_id]) if record_id in s else "ABSENT" for s in (old, new)
        )

    for pair, ids in group_rows(latest, get_transition):
        yield *pair, len(ids), (
            None if "ABSENT" in pair else sum(new[i] - old[i] for i in ids)
        )


@expectation
def learned_market_cutoffs(t):
    for market, rows in group_rows(t.labelled, lambda r: t.source[r.source_id].market):
        if invalid_n := sum(r.is_invalid for r in rows):
            flagged = {
                n: [r.is_invalid for r in rows if score(r.name) >= n]
                for n in range(1, 14)
            }
            f1 = {
                n: 2 * sum(labels) / (len(labels) + invalid_n)
                for n, labels in flagged.items()
            }
            yield market, len(rows), invalid_n, max(f1, key=f1.get), max(
                f1.values()
            ), f1[7]


@expectation
def learned_junk_words(t):
    pairs = (
        (w, r.is_invalid)
        for r in t.labelled
        if score(r.name) < 4
        for w in words(key(r.name))
    )
    for word, labels in group_rows(pairs, lambda pair: pair[0]):
        n = len(labels)
        k = sum(is_invalid for _, is_invalid in labels)
        z = 1.96
        wilson_lower = (k + z * z / 2 - z * math.sqrt(k * (n - k) / n + z * z / 4)) / (
            n + z * z
        )
        if wilson_lower >= 0.5:
            yield word, n, k, wilson_lower


@expectation
def name_surprise_scores(t):
    name_counts = Counter(trim(r.name) for r in t.records if trim(r.name))
    bigrams = {name: list(pairwise(["start", *name, "end"])) for name in name_counts}
    counts = Counter(bigram for name in name_counts for bigram in bigrams[name])
    prefix_counts = Counter(a for a, _ in counts.elements())
    vocab_size = len(set("".join(name_counts))) + 1
    for name, n in name_counts.items():
        bits = (
            -math.log2((counts[a, b] + 1) / (prefix_counts[a] + vocab_size))
            for a, b in bigrams[name]
        )
        yield name, n, statistics.fmean(bits)


@pytest.mark.parametrize("name", EXPECTED)
def test_result_matches_python_reference(spark, request, name):
    # Review labels in the edge-case tables are random, so they yield no junk words.
    data_dir = request.getfixturevalue(
        "sample_dir" if "junk" in name else "awkward_dir"
    )
    expected = list(EXPECTED[name](load(data_dir)))
    assert expected
    assert_same_rows(all_plans()[name](spark, data_dir), expected)
