"""Tests that infection propagation converges in far fewer iterations than the chain length."""

import pytest

from wireloom.operators import graphs
from wireloom.plans.graph import compute_exposure_times, compute_reachability
from wireloom.sources.tables import literal_dataframe

CHAIN_LENGTH = 500
INFECTED = [(0, 1), (300, 250)]
# One chain edge is too early to propagate the infection; the extra edges add a cycle and a bypass.
LINKS = [
    (host, host + 1, 7 if host == 450 else 10 + host) for host in range(CHAIN_LENGTH)
]
LINKS += [(CHAIN_LENGTH, 0, 900), (100, 130, 120), (40, 41, 45)]


@pytest.fixture
def tables(spark):
    infected_df = literal_dataframe(spark, INFECTED, "host int, alert_time int")
    return infected_df, literal_dataframe(spark, LINKS, "src int, dst int, time int")


@pytest.fixture
def steps(monkeypatch):
    def measure_spy(df, **metrics):
        calls.append(df)
        return original_measure(df, **metrics)

    calls, original_measure = [], graphs.measure
    monkeypatch.setattr(graphs, "measure", measure_spy)
    return calls


def brute_force_min_labels(labels, propagate):
    """Compute each reachable host's minimum label by brute force and return sorted rows."""
    for _ in LINKS:
        for src, dst, time in LINKS:
            if src in labels and (candidate := propagate(labels[src], time)):
                labels[dst] = min(candidate, labels.get(dst, candidate))
    return sorted((host, *label) for host, label in labels.items())


def test_reachability_matches_brute_force_in_few_iterations(tables, steps):
    seeds = {host: (0, host) for host, _ in INFECTED}
    expected = brute_force_min_labels(seeds, lambda label, _: (label[0] + 1, label[1]))
    assert sorted(compute_reachability(*tables).collect()) == expected
    assert len(expected) == CHAIN_LENGTH + 1
    assert len(steps) < 45


@pytest.mark.usefixtures("as_if_huge")
def test_exposure_times_match_brute_force_in_few_iterations(tables, steps):
    seeds = {host: (time, "alert") for host, time in INFECTED}
    expected = brute_force_min_labels(
        seeds, lambda label, time: time >= label[0] and (time, "link")
    )
    assert sorted(compute_exposure_times(*tables).collect()) == expected
    assert len(expected) == 451
    assert len(steps) < 45
