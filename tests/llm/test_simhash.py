import random
from itertools import combinations, pairwise

import pytest
from xxhash import xxh64_intdigest

from casetally.llm import queries
from casetally.llm.contraction import compute_component_labels
from casetally.llm.hamming import find_near_duplicate_edges
from casetally.llm.simhash import (
    drop_near_duplicates,
    near_duplicate_groups,
    with_fingerprint,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    column,
    documents,
    generate_text,
    sample,
    with_clashing_columns,
)
from tests.support import make_df, to_sorted_tuples


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[n : n + 3] for n in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    bit_counts = (sum(value >> bit & 1 for value in hashes) for bit in range(64))
    return sum(
        1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes)
    )


def distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def reference_components(edges) -> set[frozenset[int]]:
    components: dict[int, set[int]] = {}
    for a, b in edges:
        smaller, larger = sorted(
            (components.setdefault(a, {a}), components.setdefault(b, {b})), key=len
        )
        if smaller is not larger:
            larger |= smaller
            components |= dict.fromkeys(smaller, larger)
    return set(
        map(
            frozenset,
            {id(component): component for component in components.values()}.values(),
        )
    )


def test_fingerprints_match_reference_for_edge_case_and_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "four words tie often",
        "ÉCOLE Normale",
        generate_text(random.Random(0), 70_000),
    ]
    fingerprints = column(with_fingerprint(documents(spark, texts)), "fingerprint")
    assert [value % 2**64 for value in fingerprints] == list(
        map(plain_fingerprint, texts)
    )


@pytest.fixture(scope="module")
def clustered() -> list[int]:
    rng, fingerprints = random.Random(0), set()
    for centre in [0, 2**63, 2**64 - 1, *(rng.getrandbits(64) for _ in range(12))]:
        flippable_bits = [0, 31, 32, 63, *rng.sample(range(64), 12)]
        for _ in range(rng.choice([3, 60])):
            fingerprints.add(
                centre
                ^ sum(
                    {1 << bit for bit in rng.sample(flippable_bits, rng.randint(0, 5))}
                )
            )
    return sorted(value - 2**63 for value in fingerprints)


@pytest.mark.parametrize("max_distance", [1, 2, 5])
def test_near_duplicate_edges_match_brute_force(spark, clustered, max_distance):
    fingerprints_df = make_df(spark, "fingerprint bigint", zip(clustered))
    expected_edges = {
        pair for pair in combinations(clustered, 2) if distance(*pair) <= max_distance
    }
    assert (
        set(to_sorted_tuples(find_near_duplicate_edges(fingerprints_df, max_distance)))
        == expected_edges
    )


@pytest.mark.parametrize(("max_distance", "max_bucket"), [(2, 0), (2, 2), (3, 2)])
def test_oversized_buckets_preserve_connected_components(
    spark, clustered, max_distance, max_bucket
):
    fingerprints_df = make_df(spark, "fingerprint bigint", zip(clustered))
    expected_edges = {
        pair for pair in combinations(clustered, 2) if distance(*pair) <= max_distance
    }
    edges = to_sorted_tuples(
        find_near_duplicate_edges(fingerprints_df, max_distance, max_bucket)
    )
    assert {tuple(sorted(edge)) for edge in edges} <= expected_edges
    assert reference_components(edges) == reference_components(expected_edges)


def test_connected_components_of_long_chain_and_large_star(spark, many_partitions):
    edges = [*pairwise(range(600)), *((-1, -n) for n in range(2, 3000)), (7000, 7000)]
    random.Random(0).shuffle(edges)
    labels = to_sorted_tuples(
        compute_component_labels(
            make_df(spark, "a bigint, b bigint", edges).repartition(8)
        )
    )
    assert reference_components(labels) == reference_components(edges)
    assert len({label for _, label in labels}) == 3


def test_deduplication_keeps_one_row_per_group(spark):
    text, other_text = (generate_text(random.Random(seed), 4000) for seed in (1, 2))
    rows = [(n, text + " more" * (n % 2)) for n in range(10, 200)]
    rows += [
        (None, text),
        (1, None),
        (2, ""),
        (3, " "),
        *[(4, other_text)] * 3,
        (4, other_text.upper()),
    ]
    rows += [(5, "one text"), (5, "another text"), *[(None, "no id")] * 2]
    clashing_columns = ("fingerprint", "rows", "place", "match", "text_hash")
    docs = with_clashing_columns(
        make_df(spark, "doc_id bigint, text string", rows), *clashing_columns
    )
    deduplicated = drop_near_duplicates(docs).toArrow()
    assert deduplicated.column_names == docs.columns
    assert to_sorted_tuples(deduplicated, "doc_id") == [
        (None,),
        (1,),
        (4,),
        (5,),
        (5,),
        (10,),
    ]
    assert set(to_sorted_tuples(deduplicated, *clashing_columns)) == {
        ("mine",) * len(clashing_columns)
    }


def test_empty_table(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()


def test_report_matches_brute_force(spark, data_root):
    texts = to_sorted_tuples(
        sample(data_root / "sf0.01", "documents"), "doc_id", "text"
    )
    fingerprints = {doc_id: plain_fingerprint(text) for doc_id, text in texts}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if distance(fingerprints[a], fingerprints[b]) <= 2
    ]
    canonical_ids = {
        doc_id: min(component)
        for component in reference_components(edges)
        for doc_id in component
    }
    expected_rows = [
        (doc_id, f"{value:016x}", canonical_ids.get(doc_id, doc_id))
        for doc_id, value in fingerprints.items()
    ]
    assert (
        to_sorted_tuples(queries.near_duplicates(spark, str(data_root / "sf0.01")))
        == expected_rows
    )
