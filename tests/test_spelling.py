"""Check spelling suggestions against a brute-force comparison of all keyword pairs."""

import random
from functools import cache

from shoptrail.mining.spelling import spelling_suggestions
from tests.support import make_action, assert_rows, make_typed_actions


@cache
def edits(one, other):
    if not one or not other:
        return len(one + other)
    substitution_cost = edits(one[1:], other[1:]) + (one[0] != other[0])
    return min(substitution_cost, edits(one[1:], other) + 1, edits(one, other[1:]) + 1)


def test_suggestions_match_brute_force(spark):
    # The keywords and their misspellings are synthetic.
    rng = random.Random(0)
    alphabet = "abA 岚😀"
    session_counts = {}
    for length in (1, 2, 3, 3, 4, 4, 5, 6, 7, 9, 13, 20):
        base_keyword = "".join(rng.choices(alphabet, k=length))
        for _ in range(40):
            typo = base_keyword
            for _ in range(rng.randint(1, 3)):
                pos = rng.randint(0, len(typo))
                typo = (
                    typo[:pos]
                    + rng.choice(["", "", *alphabet])
                    + typo[pos + rng.randint(0, 1) :]
                )
            session_counts[typo or "a"] = rng.choice([1] * 12 + [2, 2, 5])
        session_counts[base_keyword] = rng.choice([10, 10, 25])

    expected = []
    for keyword, count in session_counts.items():
        candidates = [
            (edits(keyword, other), -n, other)
            for other, n in session_counts.items()
            if n >= 5 * count
        ]
        distance, _, suggestion = min(candidates, default=(3, 0, ""))
        if distance <= 2 and 2 * distance < len(keyword):
            expected.append(
                (keyword, count, suggestion, distance, session_counts[suggestion])
            )

    rows = [
        make_action(f"s{n}", "2019-09-01 7:00:00", search_keyword=keyword)
        for keyword, count in session_counts.items()
        for n in [0, *range(count)]
    ]
    assert len(expected) > 150
    assert_rows(spelling_suggestions(make_typed_actions(spark, rows)), expected)
