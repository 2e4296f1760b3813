"""Test the edit-distance join and identity matching for emergency teachers. All names are synthetic."""

import random

import numpy as np
import pytest

from cohortflow.catalog import QUERIES
from cohortflow.operators import similarity
from cohortflow.plans.reliefs import candidates
from tests.comparison import assert_same_rows, largest_partition_share, collect_sorted


def reference_edit_distances(text, targets):
    """Return the Levenshtein distance from text to each target using the full dynamic programming algorithm."""
    width = max(map(len, targets))
    code_points = np.array(
        [[*map(ord, target), *[-1] * (width - len(target))] for target in targets]
    )
    row = np.tile(np.arange(width + 1), (len(targets), 1))
    for char in text:
        diagonal = row[:, :-1] + (code_points != ord(char))
        row = row + 1
        row[:, 1:] = np.minimum(row[:, 1:], diagonal)
        row = np.minimum.accumulate(row - np.arange(width + 1), axis=1) + np.arange(
            width + 1
        )
    return row[range(len(targets)), list(map(len, targets))].tolist()


@pytest.mark.parametrize(("max_distance", "intact"), [(3, 3), (1, 1), (0, 2)])
def test_edit_distance_join_finds_all_pairs_within_max_distance(
    frame, max_distance, intact
):
    rng, alphabet = random.Random(5), "abcé😀 "

    def apply_random_edits(text):
        for _ in range(rng.randint(0, 4)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", *alphabet])
                + text[pos + rng.randint(0, 1) :]
            )
        return text

    targets = sorted(
        {
            "".join(rng.choices(alphabet, k=rng.choice([*range(16), 80])))
            for _ in range(300)
        }
    )
    search_terms = [apply_random_edits(text) for text in targets]
    expected = {
        (text, target, distance)
        for text in search_terms
        for target, distance in zip(targets, reference_edit_distances(text, targets))
        if distance <= max_distance
    }
    input_dfs = (
        frame("key string", [(text,) for text in [*texts, texts[0], None]])
        for texts in (search_terms, targets)
    )
    assert_same_rows(
        similarity.edit_distance_join(
            *input_dfs, max_distance, intact, members_per_block=4
        ),
        expected,
    )


def test_skewed_blocking_key_is_spread_across_partitions(
    spark, frame, no_automatic_broadcasts, monkeypatch
):
    partition_shares = []
    original_salted_join = similarity.salted_join

    def spy_salted_join(*args, **kwargs):
        pairs = original_salted_join(*args, **kwargs)
        partition_shares.append(largest_partition_share(pairs))
        return pairs

    monkeypatch.setattr(similarity, "salted_join", spy_salted_join)
    targets_df = spark.range(1_000, 10_000).selectExpr(
        "'maximiliana featherston ' || id"
    )
    search_df = frame("name string", [("maximiliana featherston 1234",)])
    assert (
        similarity.edit_distance_join(
            search_df, targets_df, 1, members_per_block=50
        ).count()
        == 36
    )
    assert max(partition_shares) < 0.25


def test_identity_candidates_match_brute_force_on_sample_data(spark, data_dir, duck):
    people = duck.sql("""
        SELECT DISTINCT id, (lower(rtrim(occup_email, ' ')) LIKE '%@school.example') IS NOT TRUE, first, surname
        FROM (SELECT *, unnest([given1, preferred]) AS first FROM community)
        WHERE id NOT IN (SELECT student_id FROM student_years) AND trim(first, ' ') <> '' AND trim(surname, ' ') <> ''
    """).fetchall()
    teachers = duck.sql("""
        SELECT DISTINCT code, first_name, last_name FROM emergency_teachers_load e
        WHERE first_name <> '' AND last_name <> '' AND NOT EXISTS (
            FROM community WHERE school_email AND lower(rtrim(occup_email, ' ')) = lower(e.email)
        )
    """).fetchall()
    names = [
        f"{first.strip(' ')} {last.strip(' ')}".lower() for *_, first, last in people
    ]
    expected = []
    for teacher in teachers:
        scored_people = zip(
            reference_edit_distances(" ".join(teacher[1:]).lower(), names), people
        )
        min_distances = {}
        for distance, _, person_id in sorted(
            (d, no_school_email, person_id)
            for d, (person_id, no_school_email, *_) in scored_people
            if d <= 3
        ):
            min_distances.setdefault(person_id, distance)
        expected += [
            (*teacher, *pair, rank)
            for rank, pair in zip(range(1, 6), min_distances.items())
        ]
    assert expected
    assert_same_rows(QUERIES["relief_identity_candidates"](spark, data_dir), expected)


def test_candidate_ranking_breaks_ties_by_school_email_and_excludes_students(
    school_of, frame
):
    people = [
        {"id": person_id, "given1": "Zoë ", "surname": "LEE"}
        for person_id in range(1, 9)
    ]
    people[7]["occup_email"] = "z@School.example "
    people += [
        {"id": 20, "given1": "Alexandra", "preferred": "Zoe", "surname": "Lee"},
        {"id": 21, "surname": "Lee"},
    ]
    school = school_of(community=people, student_years=[{"student_id": 2}])
    teachers = frame(
        "code string, first_name string, last_name string",
        [("ZL", "Zoe", "Lee"), ("XL", "", "Lee")],
    )
    ranked_df = candidates.rank_identity_candidates(school, teachers)
    assert collect_sorted(ranked_df, "rank", "person_id", "distance") == [
        (1, 20, 0),
        (2, 8, 1),
        (3, 1, 1),
        (4, 3, 1),
        (5, 4, 1),
    ]
