"""Test fuzzy matching against brute-force pairwise Levenshtein distances."""

import random

from staylens.operators.edits import fuzzy_match_texts
from staylens.queries import lookups
from tests.compare import assert_same_rows
from tests.samples import listing, make_dataframe, write_tables


def distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def test_fuzzy_match_finds_all_pairs_within_two_edits_at_any_length(spark):
    rng = random.Random(0)
    alphabet = "abé\N{HOUSE BUILDING}"

    def apply_random_edits(text: str) -> str:
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", *alphabet])
                + text[pos + rng.randint(0, 1) :]
            )
        return text

    candidates = sorted(
        {"".join(rng.choices(alphabet, k=size % 30)) for size in range(90)}
    )
    queries = {apply_random_edits(text) for text in candidates * 4}
    expected = [
        (query, candidate, edits)
        for query in queries
        for candidate in candidates
        if abs(len(query) - len(candidate)) <= 2
        and (edits := distance(query, candidate)) <= 2
    ]
    input_dfs = (
        make_dataframe(spark, zip(texts), "text string")
        for texts in (queries, candidates)
    )
    assert_same_rows(fuzzy_match_texts(*input_dfs), expected)


def test_suggestions_rank_by_edit_distance_then_frequency_then_name(spark, tmp_path):
    long_name = "Hill " * 2_000
    names = ["Café Row", "Birch", "BIRCH", "BIRCH", "Larch", "Perch", "", long_name]
    listings = [listing(i, neighbourhood=name) for i, name in enumerate(names)]
    listings.append(listing(99, neighbourhood="Ghost Town", room_type=None))
    suggestions = {
        "  cafe\N{COMBINING ACUTE ACCENT}   ROW": ("Café Row", 0),
        "birc": ("BIRCH", 1),
        "Parch": ("Larch", 1),
        "Pirch": ("BIRCH", 1),
        "Perchxx": ("Perch", 2),
        f"x{long_name}x": (None, None),
        f"x{long_name}": (long_name, 1),
        "Ghost Town": (None, None),
        " ": (None, None),
    }
    requested_names = [*suggestions, *suggestions, "Birch", "", None]
    request_log = [
        {"request_id": i, "neighbourhood": name}
        for i, name in enumerate(requested_names)
    ]
    data_dir = write_tables(
        tmp_path, {"listings": listings, "price_requests": request_log * 2}
    )
    expected = [(name, 2, *suggestion) for name, suggestion in suggestions.items()]
    assert_same_rows(lookups.lookup_name_suggestions(spark, data_dir), expected)
