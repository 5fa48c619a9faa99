"""Test the generic operators against brute-force results, with and without skew handling."""

import itertools
import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from tests.support import to_multiset
from wireloom.operators import graphs
from wireloom.operators.lookback import with_recent_events
from wireloom.operators.ranking import lower_medians, most_frequent, value_counts
from wireloom.operators.sequences import Sequences
from wireloom.operators.sessions import merge_sessions
from wireloom.operators.skew import find_hot_keys, lookup_join, two_sided_skew_join
from wireloom.sources.tables import literal_dataframe
from wireloom.workspace import checkpoint

KEYS = ["hot"] * 6 + [None] * 3 + list("abcdefghi")


@pytest.fixture(params=["small", "huge"])
def any_size(request):
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")


@pytest.fixture
def rows():
    rng = random.Random(3)
    return [
        (rng.choice(KEYS), position, rng.choice([None, *range(12)]))
        for position in range(600)
    ]


@pytest.fixture
def table(spark, rows):
    return checkpoint(
        literal_dataframe(spark, rows, "key string, place int, value int").repartition(
            4
        )
    )


def group_by_key(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row[0]].append(row)
    return groups


@pytest.mark.usefixtures("as_if_huge")
def test_only_keys_exceeding_per_task_row_share_are_hot(table):
    assert len(find_hot_keys(table, ["key"])) == 2
    assert find_hot_keys(table, ["place"]) == []


def test_detects_hot_null_key_among_unique_keys(spark):
    df = spark.range(300_000).selectExpr("if(id % 3 = 0, NULL, id) AS key", "id")
    assert len(find_hot_keys(df, ["key"])) == 1
    assert find_hot_keys(df, ["id"]) == []


@pytest.mark.usefixtures("any_size")
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_is_null_safe_for_each_join_type(spark, rows, table, how):
    names = {"hot": "H", None: "N", "a": "A", "absent": "X"}
    lookup_df = literal_dataframe(spark, names.items(), "key string, name string")
    expected = {
        "inner": [(*row, names[row[0]]) for row in rows if row[0] in names],
        "left": [(*row, names.get(row[0])) for row in rows],
        "semi": [row for row in rows if row[0] in names],
        "anti": [row for row in rows if row[0] not in names],
    }
    assert to_multiset(
        lookup_join(table, lookup_df, ["key"], how).collect()
    ) == to_multiset(expected[how])


@pytest.mark.usefixtures("as_if_huge")
def test_lookup_join_distributes_hot_key_across_partitions(spark):
    facts_df = spark.range(4_000).selectExpr("7 AS key", "id")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        joined_df = lookup_join(facts_df, spark.range(10).toDF("key"), ["key"])
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(partition_sizes) == 4_000
    assert len(partition_sizes) == 8
    assert max(partition_sizes) < 600


@pytest.mark.usefixtures("as_if_huge")
def test_two_sided_skew_join_emits_each_pair_once_and_distributes_hot_keys(spark):
    left_keys = ["left"] * 2_000 + ["both"] * 400 + ["right", "rare", "lone"]
    right_keys = ["right"] * 400 + ["both"] * 80 + ["left", "rare", "rare"]
    left_df = literal_dataframe(spark, enumerate(left_keys), "a int, key string")
    right_df = literal_dataframe(spark, enumerate(right_keys), "b int, key string")
    pairs = (
        two_sided_skew_join(left_df, right_df, ["key"])
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert to_multiset((pair.a, pair.b) for pair in pairs) == to_multiset(
        (a, b)
        for a, left_key in enumerate(left_keys)
        for b, right_key in enumerate(right_keys)
        if left_key == right_key
    )
    for hot_key in ("left", "right", "both"):
        assert len({pair.task for pair in pairs if pair.key == hot_key}) == 8


@pytest.mark.usefixtures("any_size")
def test_sequence_window_functions_span_block_boundaries(rows, table):
    expected = []
    for sequence in group_by_key(rows).values():
        for index, row in enumerate(sequence):
            values = [value for *_, value in sequence[: index + 1] if value is not None]
            previous = sequence[index - 1][2] if index else None
            expected.append((*row, previous, index + 1, max(values, default=None)))
    result = (
        Sequences.of(table, ["key"], ["place"])
        .with_previous(previous="value")
        .with_row_number("number")
        .with_running_max("peak", "value")
    )
    assert to_multiset(result.rows.collect()) == to_multiset(expected)


@pytest.mark.usefixtures("any_size")
def test_modes_medians_and_distinct_counts_are_exact(rows, table):
    counts_df = checkpoint(
        value_counts(table, ["key"], ["place", "value"], total=F.sum("value"))
    )
    summary_df = counts_df.groupBy("key").agg(
        F.sum("total"), count("value"), most_frequent("value")
    )
    values_by_key = {
        key: [value for *_, value in group if value is not None]
        for key, group in group_by_key(rows).items()
    }
    assert to_multiset(summary_df.collect()) == to_multiset(
        (key, sum(values), len(set(values)), min(statistics.multimode(values)))
        for key, values in values_by_key.items()
    )
    medians = {
        key: statistics.median_low(values) for key, values in values_by_key.items()
    }
    assert dict(lower_medians(counts_df, ["key"], "value").collect()) == medians


def test_sessions_merge_nested_intervals_and_intervals_within_gap(spark):
    spans = [
        (0, 100),
        (20, 30),
        (109, 109),
        (119, 125),
        (134, 134),
        (-10, -10),
        (-19, -19),
    ]
    df = literal_dataframe(
        spark, [(0, *span, 1) for span in spans], "k int, a int, b int, n int"
    )
    sessions_df = merge_sessions(df, ["k"], "a", "b", 10, [F.sum("n").alias("n")])
    assert sorted(sessions_df.drop("k").collect()) == [
        (-19, -10, 2),
        (0, 109, 3),
        (119, 134, 2),
    ]


@pytest.mark.usefixtures("any_size")
def test_lookback_window_bounds_are_inclusive(spark, rows, table):
    events = [(key, time) for key in ("hot", "a") for time in range(-20, 600, 7)]
    result_df = with_recent_events(
        table,
        literal_dataframe(spark, events, "key string, time int"),
        ["key"],
        "place",
        14,
    )
    assert {
        row.place: sorted(time for (time,) in row.recent or [])
        for row in result_df.collect()
    } == {
        row_time: [
            time
            for event_key, time in events
            if event_key == key and 0 <= row_time - time <= 14
        ]
        for key, row_time, _ in rows
    }


@pytest.mark.usefixtures("any_size")
def test_connected_components_handles_long_chains_and_hubs(spark):
    chain = [f"c{i:03}" for i in range(120)]
    star = ["hub", *(f"s{i}" for i in range(100))]
    edges = [*itertools.pairwise(chain), *((leaf, "hub") for leaf in star[1:])]
    edges += [("x", "y"), ("y", "x")]
    components_df = graphs.connected_components(
        literal_dataframe(spark, edges, "src string, dst string")
    )
    groups = group_by_key(components_df.select("leader", "vertex").collect()).values()
    assert sorted(sorted(vertex for _, vertex in group) for group in groups) == [
        chain,
        sorted(star),
        ["x", "y"],
    ]


@pytest.mark.usefixtures("any_size")
def test_page_rank_matches_reference_power_iteration(spark):
    rng = random.Random(8)
    edges = {
        (rng.choice([0] * 9 + list(range(20))), rng.randrange(30)) for _ in range(90)
    }
    out_edges = group_by_key(edges)
    vertices = {vertex for edge in edges for vertex in edge}
    scores = dict.fromkeys(vertices, 1 / len(vertices))
    for _ in range(4):
        dangling_mass = sum(
            scores[vertex] for vertex in vertices if not out_edges[vertex]
        )
        scores = {
            vertex: (0.15 + 0.85 * dangling_mass) / len(vertices)
            + 0.85
            * sum(
                scores[src] / len(out_edges[src]) for src, dst in edges if dst == vertex
            )
            for vertex in vertices
        }
    ranks_df = graphs.page_rank(
        literal_dataframe(spark, edges, "src int, dst int"), 4, 0.85
    )
    assert dict(ranks_df.select("vertex", "score").collect()) == pytest.approx(
        scores, rel=1e-12
    )


@pytest.mark.usefixtures("as_if_huge")
def test_iteration_join_does_not_shuffle_or_sort_cached_edges(spark, capsys):
    edges_df = checkpoint(spark.range(200).selectExpr("id % 3 AS src", "id AS dst"))
    with graphs.OutgoingEdges(edges_df) as out_edges:
        joined_df = out_edges.join(spark.range(3).toDF("src"), size=48)
        joined_df.explain()
        assert joined_df.count() == 200
    plan_above_edge_scan, _, _ = capsys.readouterr().out.partition("InMemoryTableScan")
    assert "SortMergeJoin" in plan_above_edge_scan
    assert (
        "Exchange" not in plan_above_edge_scan and "Sort [" not in plan_above_edge_scan
    )
