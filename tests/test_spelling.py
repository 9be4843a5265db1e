from random import Random

from casetally.operators import spelling
from casetally.operators.spelling import match_within_two_edits
from casetally.queries.value import unpriced_regimen_matches
from tests.support import append_input_files, make_df, order, to_sorted_tuples

LETTERS = "abé𝒫 "


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def assert_finds_nearest_matches(spark, known_names: list[str], rng: Random) -> None:
    def add_typos(text: str) -> str:
        for _ in range(rng.randint(1, 3)):
            pos = rng.randint(0, len(text))
            suffix = text[pos + rng.randint(0, 1) :]
            text = text[:pos] + rng.choice(["", *LETTERS]) + suffix
        return text

    query_names = {add_typos(text) for text in known_names * 10} - set(known_names)
    matches_df = match_within_two_edits(
        make_df(spark, "name string", [(text,) for text in query_names]),
        make_df(spark, "name string, uses int", [(text, 1) for text in known_names]),
        "name",
        prefer="uses",
    )
    nearest = {
        text: min(
            (edit_distance(text, candidate), candidate) for candidate in known_names
        )
        for text in query_names
    }
    expected_rows = [
        (text, *best_match)
        for text, best_match in nearest.items()
        if best_match[0] <= 2
    ]
    assert to_sorted_tuples(
        matches_df.selectExpr("name", "distance", "nearest.name AS other")
    ) == sorted(expected_rows)


def test_finds_all_nearest_matches_with_correct_edit_distance(spark):
    rng = Random(8)
    known_names = {
        "".join(rng.choices(LETTERS, k=length)) for length in [*range(1, 28)] * 2
    }
    assert_finds_nearest_matches(spark, sorted(known_names), rng)


def test_finds_nearest_matches_when_many_names_share_a_signature(spark, monkeypatch):
    monkeypatch.setattr(spelling, "MAX_PARTNERS", 3)
    rng = Random(9)
    known_names = [
        f"mri brain with contrast no {number}"
        for number in rng.sample(range(10**4), 40)
    ]
    assert_finds_nearest_matches(spark, known_names, rng)


def test_misspelled_regimen_matches_most_frequent_nearest_priced_name(spark, tmp_path):
    # The typos are synthetic.
    long_name = "protocol " * 300
    names = [
        "CT Hip",
        "ct hip ",
        "US Hip",
        "T Hip",
        " t hip",
        "UT Hip",
        "Biopsy",
        "",
        None,
    ]
    names += [f"{long_name}MRI", f"{long_name}MIR"]
    orders = [order(f"o{i}", regimen_name=name) for i, name in enumerate(names)]
    assert to_sorted_tuples(
        unpriced_regimen_matches(spark, append_input_files(tmp_path, order_log=orders))
    ) == [
        (f"{long_name}mir", 1, f"{long_name}mri", 2, 3000),
        ("t hip", 2, "ct hip", 1, 1000),
        ("ut hip", 1, "ct hip", 1, 1000),
    ]
