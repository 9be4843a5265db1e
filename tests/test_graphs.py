"""Test connected components and absorption probabilities against brute-force references."""

from collections import Counter, defaultdict
from itertools import pairwise
from random import Random
from unittest.mock import Mock

import numpy as np
import pytest

from casetally.operators import absorption
from casetally.operators.absorption import compute_absorption_probabilities
from casetally.operators.components import connected_components
from casetally.queries.history import open_status_outlook
from tests.support import expected, make_df, to_sorted_tuples

EDGE_SCHEMA = "graph string, a string, b string"
TRANSITION_SCHEMA = "chain string, state string, target string, weight bigint"
ABSORBING_STATES = {"won": ["win"], "lost": ["lose"]}


def reference_components(edges):
    components = defaultdict(set)
    for graph, a, b in edges:
        if a != b:
            component = components[graph, a] | components[graph, b] | {a, b}
            components.update({(graph, node): component for node in component})
    return sorted(
        (graph, node, min(component), len(component))
        for (graph, node), component in components.items()
    )


def test_connected_components_on_long_chain_and_random_graph(spark):
    rng = Random(3)
    nodes = [f"n{i:03}" for i in range(200)]
    edges = [("chain", a, b) for a, b in pairwise(rng.sample(nodes, 200))]
    edges += [("sparse", *rng.choices(nodes, k=2)) for _ in range(110)]
    edges += [
        ("odd", "é", "z"),
        ("odd", "z", "é"),
        ("odd", "z", "é"),
        ("odd", "self", "self"),
    ]
    assert to_sorted_tuples(
        connected_components(make_df(spark, EDGE_SCHEMA, edges))
    ) == reference_components(edges)


def test_connected_components_with_high_degree_node(spark, eager_splitting):
    edges = [("g", "n150", f"n{i:03}") for i in range(300)] + [("g", "x", "y")]
    assert to_sorted_tuples(
        connected_components(make_df(spark, EDGE_SCHEMA, edges))
    ) == reference_components(edges)


def reference_absorption_probabilities(transitions, outcomes):
    """Approximate absorption probabilities by raising the transition matrix to the power 2 ** 20."""
    results = {}
    absorbing_states = {state for states in outcomes for state in states}
    for chain in {transition[0] for transition in transitions}:
        chain_transitions = [
            transition[1:]
            for transition in transitions
            if transition[0] == chain and transition[1] not in absorbing_states
        ]
        states = list(
            {state for transition in chain_transitions for state in transition[:2]}
            | absorbing_states
        )
        out_weights = Counter()
        for state, _, weight in chain_transitions:
            out_weights[state] += weight
        transition_matrix = np.diag(
            [float(state not in out_weights) for state in states]
        )
        for state, target, weight in chain_transitions:
            transition_matrix[states.index(state), states.index(target)] = (
                weight / out_weights[state]
            )
        limit_matrix = np.linalg.matrix_power(transition_matrix, 2**20)
        for state in out_weights:
            row = dict(zip(states, limit_matrix[states.index(state)], strict=True))
            results[chain, state] = [
                sum(row[absorbing_state] for absorbing_state in outcome)
                for outcome in outcomes
            ]
    return results


def assert_probabilities_match(result_df, expected_probabilities):
    rows = to_sorted_tuples(result_df)
    assert [row[:2] for row in rows] == sorted(expected_probabilities)
    for chain, state, *probabilities in rows:
        assert probabilities == pytest.approx(
            expected_probabilities[chain, state], abs=1e-9
        )


def test_status_outlook_matches_reference_absorption_probabilities(spark, messy):
    transition_counts = expected(messy, "status_transitions")
    transitions = to_sorted_tuples(
        transition_counts, "org_id", "from_status", "to_status", "moves"
    )
    outcomes = [
        ["authorized", "no_auth_required"],
        ["denied", "rejected"],
        ["cancelled"],
    ]
    assert_probabilities_match(
        open_status_outlook(spark, messy),
        reference_absorption_probabilities(transitions, outcomes),
    )


def test_absorption_is_one_for_nearly_closed_cycle_and_zero_for_closed_cycle(spark):
    cycle = [("a", "b", 10**6), ("b", "a", 10**6)]
    transitions = [("leaky", *edge) for edge in [*cycle, ("a", "win", 1)]]
    transitions += [("closed", *edge) for edge in cycle]
    probabilities_df = compute_absorption_probabilities(
        make_df(spark, TRANSITION_SCHEMA, transitions), ABSORBING_STATES
    )
    expected_probabilities = {
        (chain, state): [chain == "leaky", 0] for chain, state, _, _ in transitions
    }
    assert_probabilities_match(
        probabilities_df,
        {key: list(map(float, value)) for key, value in expected_probabilities.items()},
    )


def test_handles_dead_ends_closed_cycles_and_transitions_from_absorbing_states(spark):
    edges = [
        ("a", "b", 9000),
        ("b", "a", 8000),
        ("b", "win", 5000),
        ("a", "c", 1),
        ("c", "d", 2),
    ]
    edges += [
        ("d", "a", 1),
        ("d", "lose", 1),
        ("d", None, 1),
        ("e", "f", 1),
        ("f", "e", 1),
    ]
    transitions = [("big", *edge) for edge in [*edges, ("win", "a", 7)]] + [
        ("small", "a", "lose", 1)
    ]
    probabilities_df = compute_absorption_probabilities(
        make_df(spark, TRANSITION_SCHEMA, transitions), ABSORBING_STATES
    )
    assert_probabilities_match(
        probabilities_df,
        reference_absorption_probabilities(transitions, ABSORBING_STATES.values()),
    )


def test_large_chain_with_nearly_closed_cycle_is_solved_exactly_in_few_passes(
    spark, monkeypatch
):
    edges = [
        ("hub", "lose", 1500),
        ("x", "y", 10**5),
        ("y", "x", 10**5),
        ("y", "win", 1),
    ]
    for state in map("s{}".format, range(1500)):
        edges += [("hub", state, 1), (state, "hub", 10**6), (state, "win", 10**6)]
    eliminate_spy = Mock(wraps=absorption._eliminate_some)
    monkeypatch.setattr(absorption, "_eliminate_some", eliminate_spy)
    transitions_df = make_df(spark, TRANSITION_SCHEMA, [("c", *edge) for edge in edges])
    probabilities_df = compute_absorption_probabilities(
        transitions_df, ABSORBING_STATES
    )
    win_probabilities = {"hub": 1 / 3, "x": 1, "y": 1} | {
        f"s{i}": 2 / 3 for i in range(1500)
    }
    assert_probabilities_match(
        probabilities_df,
        {
            ("c", state): [p_win, 1 - p_win]
            for state, p_win in win_probabilities.items()
        },
    )
    assert eliminate_spy.call_count <= 3
