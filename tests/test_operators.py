"""Test the shared operators against brute-force references, using edge cases that are rare in the hospital data."""

import itertools
import random
from collections import Counter
from datetime import date, timedelta

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    floor,
    lit,
    spark_partition_id,
    when,
)

from tests.brute_force import (
    edit_distance,
    exact_page_rank,
    lowest_connected,
    root_and_depth,
)
from tests.building import rows
from tests.comparing import assert_same_rows, collect_rows
from wardlens.operators.graphs import connected_components, find_roots
from wardlens.operators.intervals import merge_intervals, sum_in_ranges
from wardlens.operators.joins import lookup
from wardlens.operators.ordered import OrderedGroups, find_hot_keys
from wardlens.operators.page_rank import page_rank
from wardlens.operators.ranking import rank_overall
from wardlens.operators.spelling import find_pairs_within_one_edit
from wardlens.settings import HOT_GROUP_ROWS

NO_COALESCE_OR_BROADCAST = {
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@pytest.fixture
def frame(spark):
    return lambda columns, values: spark.createDataFrame(
        pa.Table.from_pylist(rows(columns, *values))
    )


@pytest.fixture
def chance():
    return random.Random(7)


def largest_partition_share(df) -> float:
    partition_sizes = Counter(
        collect_rows(df.select(spark_partition_id(), F.hash("*") * 0))
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("hot_from", [10, 1_000_000], ids=["sliced", "whole"])
def test_ordered_groups_window_functions(frame, configure, chance, hot_from):
    configure({HOT_GROUP_ROWS.key: hot_from})
    keys = [None, *[1] * 10, *[2] * 5, *range(3, 40)]
    data = [
        (
            chance.choice(keys),
            chance.randrange(3),
            id_,
            chance.choice([None, -5, 0, id_]),
        )
        for id_ in range(400)
    ]
    groups = OrderedGroups(frame("key time id value", data), "key", ["time", "id"])

    def compute_expected(window_fn):
        sorted_rows = sorted(row for row in data if row[0] is not None)
        partitions = [
            list(group)
            for _, group in itertools.groupby(sorted_rows, lambda row: row[0])
        ]
        return [
            (*row, window_fn(group[: index + 1]))
            for group in partitions
            for index, row in enumerate(group)
        ]

    def non_null_values(window):
        return [row[3] for row in window if row[3] is not None]

    assert_same_rows(collect_rows(groups.numbered("n")), compute_expected(len))
    assert_same_rows(
        collect_rows(groups.running_sum(col("value"), "n")),
        compute_expected(lambda window: sum(non_null_values(window))),
    )
    assert_same_rows(
        collect_rows(groups.running_max(col("value"), "n")),
        compute_expected(lambda window: max(non_null_values(window), default=None)),
    )
    assert_same_rows(
        collect_rows(groups.with_previous(["value"], "before")),
        compute_expected(
            lambda window: {"value": window[-2][3]} if len(window) > 1 else None
        ),
    )


def test_hot_key_with_tied_timestamps_is_spread_across_partitions(spark, configure):
    configure(NO_COALESCE_OR_BROADCAST)
    key = when(col("id") < 200_000, -1).otherwise(floor(col("id") / 5))
    skewed_df = spark.range(600_000).select(
        "id", key.alias("key"), lit(0).alias("time")
    )
    assert find_hot_keys(skewed_df, "key") == [-1]
    numbered_df = OrderedGroups(skewed_df, "key", ["time", "id"]).numbered("n")
    assert largest_partition_share(numbered_df) < 0.15
    assert numbered_df.filter("key = -1 AND n = id + 1").count() == 200_000


def test_lookup_spreads_null_keys_across_partitions_without_matching_them(
    spark, configure
):
    configure(NO_COALESCE_OR_BROADCAST)
    child_df = spark.range(4000).select(
        "id", when(col("id") < 1000, col("id")).alias("key")
    )
    joined_df = lookup(
        child_df,
        spark.range(4000).selectExpr("id AS key", "id AS value"),
        "key",
        row_id="id",
    )
    assert largest_partition_share(joined_df) < 0.2
    assert all(key == value for _, key, value in collect_rows(joined_df))


@pytest.mark.parametrize("hot_from", [10, 1_000_000], ids=["sliced", "whole"])
def test_sum_in_ranges(frame, configure, chance, hot_from):
    configure({HOT_GROUP_ROWS.key: hot_from})
    keys = [None, 1, 1, 1, 2, 3]
    times = [None, *range(12)]
    points = [
        (chance.choice(keys), id_, chance.choice(times), chance.choice([None, -2, 5]))
        for id_ in range(200)
    ]
    intervals = [
        (chance.choice(keys), id_, chance.choice(times), chance.choice(times))
        for id_ in range(200)
    ]

    def sum_range(key, start, end):
        if None in (key, start, end):
            return 0
        return sum(
            value or 0
            for point_key, _, time, value in points
            if point_key == key and time in range(start, end + 1)
        )

    ranges = {"forward": (col("a"), col("b")), "backward": (col("b"), col("a"))}
    sums_df = sum_in_ranges(
        frame("key row a b", intervals),
        frame("key id time value", points),
        key="key",
        row_id="row",
        ranges=ranges,
    )
    expected = [
        (key, row_id, sum_range(key, a, b), sum_range(key, b, a))
        for key, row_id, a, b in intervals
    ]
    assert_same_rows(collect_rows(sums_df.select("key", "row", *ranges)), expected)


@pytest.mark.parametrize("max_gap_days", [1, 5])
def test_merge_intervals_across_unix_epoch(frame, chance, max_gap_days):
    starts = [
        date(1970, 1, 1) + timedelta(chance.randint(-300, 300)) for _ in range(250)
    ]
    intervals = [
        (chance.randrange(3), start, start + timedelta(chance.choice([0, 1, 2, 20])), 1)
        for start in starts
    ]
    expected = []
    for key, start, end, _ in sorted(intervals):
        if (
            expected
            and expected[-1][0] == key
            and (start - expected[-1][2]).days <= max_gap_days
        ):
            _, prev_start, prev_end, member_count = expected.pop()
            expected.append((key, prev_start, max(prev_end, end), member_count + 1))
        else:
            expected.append((key, start, end, 1))
    merged_df = merge_intervals(
        frame("key start end members", intervals), ["key"], max_gap_days=max_gap_days
    )
    assert_same_rows(collect_rows(merged_df), expected)


def test_rank_overall_across_buckets(frame, chance):
    scores = [chance.choice([None, *range(100)]) for _ in range(500)]
    non_null_scores = [score for score in scores if score is not None]
    ranked_df = rank_overall(
        frame("score", scores),
        floor(col("score") / 7),
        {"score": asc_nulls_last},
        "rank",
    )
    expected = [
        (score, 1 + sum(score is None or other < score for other in non_null_scores))
        for score in scores
    ]
    assert_same_rows(collect_rows(ranked_df), expected)


def test_find_roots_on_deep_chain_and_wide_star(frame, chance):
    chain = chance.sample(range(10_000), 1500)
    parents = (
        dict(itertools.pairwise(chain))
        | dict.fromkeys(range(20_000, 20_500), chain[700])
        | {-1: -2}
    )
    roots_df = find_roots(frame("node parent", parents.items()))
    assert_same_rows(
        collect_rows(roots_df),
        [(node, *root_and_depth(node, parents)) for node in parents],
    )


def test_find_roots_raises_on_cycle(frame):
    with pytest.raises(ValueError, match="3 nodes lead into a cycle"):
        find_roots(frame("node parent", [(1, 2), (2, 1), (3, 1), (4, 5)]))


def test_connected_components_on_shuffled_path_star_and_random_edges(frame, chance):
    edges = list(itertools.pairwise(chance.sample(range(300), 300)))
    edges += [(1999, leaf) for leaf in range(1000, 1100)] + [(5000, 5000)]
    edges += [
        (chance.randrange(2000, 2300), chance.randrange(2000, 2300)) for _ in range(200)
    ]
    expected = [
        (node, root) for node, root in lowest_connected(edges).items() if node != root
    ]
    assert_same_rows(collect_rows(connected_components(frame("a b", edges))), expected)


@pytest.mark.parametrize(
    "weights",
    [
        dict.fromkeys(itertools.pairwise(range(25)), 1)
        | {(24, 23): 3, (30, 31): 1, (30, 0): 9},
        {(0, 1): 50, (1, 0): 50, (1, 2): 1, (2, 3): 1, (3, 2): 1},
    ],
    ids=["long chain and dead ends", "slow leak that moves scores little by little"],
)
def test_page_rank_on_slowly_mixing_graphs(frame, weights):
    nodes = list(range(35))
    scores_df = page_rank(
        frame("node", nodes),
        frame("source target weight", [(*edge, n) for edge, n in weights.items()]),
    )
    assert dict(collect_rows(scores_df)) == pytest.approx(
        exact_page_rank(nodes, weights), rel=1e-3
    )


def test_page_rank_with_hub_spanning_multiple_adjacency_chunks(spark):
    num_leaves = 25_000
    edges_df = spark.range(1, num_leaves + 1).selectExpr(
        "0L AS source", "id AS target", "1 AS weight"
    )
    scores = dict(
        collect_rows(
            page_rank(
                spark.range(num_leaves + 1).toDF("node"), edges_df, tolerance=1e-7
            )
        )
    )
    hub_score = scores.pop(0)
    assert hub_score == pytest.approx(1 / (num_leaves + 1.85), rel=1e-7)
    assert list(scores.values()) == pytest.approx(
        [hub_score * (1 + 0.85 / num_leaves)] * num_leaves, rel=1e-7
    )


def test_pairs_within_one_edit(frame, chance):
    texts = [
        "".join(chance.choices("abéè😀😁", k=chance.randrange(5))) for _ in range(400)
    ] + ["copy"] * 150
    data = [(id_, chance.randrange(2), text) for id_, text in enumerate(texts)]
    expected = [
        (a, b, block, distance)
        for (a, block, text), (b, other_block, other_text) in itertools.combinations(
            data, 2
        )
        if block == other_block and (distance := edit_distance(text, other_text)) <= 1
    ]
    assert_same_rows(
        collect_rows(find_pairs_within_one_edit(frame("id block text", data))), expected
    )


def test_pairs_within_one_edit_with_skewed_blocking_key(frame, configure, chance):
    configure({HOT_GROUP_ROWS.key: 600})
    texts = [
        "".join(chance.choices("abé😀", k=chance.randrange(9))) for _ in range(600)
    ]
    data = [
        (id_, max(0, chance.randrange(-5, 6)), text) for id_, text in enumerate(texts)
    ]
    expected = [
        (a, b, block, distance)
        for (a, block, text), (b, other_block, other_text) in itertools.combinations(
            data, 2
        )
        if block == other_block and (distance := edit_distance(text, other_text)) <= 1
    ]
    assert_same_rows(
        collect_rows(find_pairs_within_one_edit(frame("id block text", data))), expected
    )


def test_exact_duplicate_pairs_are_spread_across_partitions(spark):
    pairs_df = find_pairs_within_one_edit(
        spark.range(400).selectExpr("id", "id DIV 1000 AS block", "'copy' AS text")
    )
    assert pairs_df.count() == 400 * 399 // 2
    assert largest_partition_share(pairs_df) < 0.3
