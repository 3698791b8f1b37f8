"""Test the generic operators against brute-force implementations on small edge-case inputs."""

import random
import statistics
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bankstrata.operators import clipping, ranking, sketches
from bankstrata.operators.components import connected_components
from bankstrata.operators.frames import repeat_rows, count_by_keys
from bankstrata.operators.missing import impute_missing, compute_imputation_values
from bankstrata.operators.sessions import aggregate_time_buckets, merge_spans
from bankstrata.operators.similarity import find_similar_pairs
from bankstrata.operators.skew import find_hot_keys, preaggregate_hot_keys, skew_join
from tests.archives import INF, NAN
from tests.brute_force import edit_distance, lowest_connected
from tests.compare import assert_rows_equal

few_examples = settings(max_examples=8, deadline=None, derandomize=True, database=None)


@pytest.mark.parametrize(
    ("values", "filled"),
    [
        (["b", "b", "a", "a", None, None, None], list("bbaaaaa")),
        ([None, None], [None, None]),
        ([], []),
    ],
)
def test_mode_imputation_ignores_nulls_and_breaks_ties_by_lowest_value(
    frame, values, filled
):
    df = frame("x string", zip(values))
    assert_rows_equal(
        impute_missing(df, compute_imputation_values(df, modes=["x"])), zip(filled)
    )


@pytest.mark.parametrize(
    ("values", "filled"),
    [
        ([NAN, 1.0, 0.0, None], [0.5, 1.0, 0.0, 0.5]),
        ([NAN, None], [None, None]),
        ([], []),
    ],
)
def test_mean_imputation_treats_nan_as_missing(frame, values, filled):
    df = frame("x double", zip(values))
    assert_rows_equal(
        impute_missing(df, compute_imputation_values(df, means=["x"])), zip(filled)
    )


def test_single_pass_imputation_values_are_independent(frame):
    rows = [
        (1, "a", None, 1.0),
        (1, "a", None, 2.0),
        (1, None, "z", 9.0),
        (1, None, None, NAN),
        (1, None, "y", 8.0),
    ]
    rows += [(None, None, "x", None)]
    actual = compute_imputation_values(
        frame("g int, a string, b string, x double", rows), ["a", "b"], ["x"], by=["g"]
    )
    assert_rows_equal(actual, [(1, "a", "y", 5.0), (None, None, "x", None)])


def test_weighted_imputation_matches_repeated_rows(frame):
    weighted_rows = [
        ("a", 1.0, 1),
        ("a", NAN, 999),
        ("b", 4.0, 1001),
        (None, 2.0, 1000),
        (None, None, 2500),
    ]
    df = frame("label string, x double, copies long", weighted_rows)
    repeated_df = repeat_rows(df, "copies")
    assert_rows_equal(
        count_by_keys(repeated_df, "label", "x", name="copies"), weighted_rows
    )
    assert_rows_equal(
        compute_imputation_values(repeated_df, ["label"], ["x"]), [("b", 6005 / 2002)]
    )
    assert_rows_equal(
        compute_imputation_values(df, ["label"], ["x"], weight="copies"),
        [("b", 6005 / 2002)],
    )


def test_sketches_stay_accurate_after_two_stage_merge(spark, monkeypatch):
    monkeypatch.setattr(sketches, "MERGE_SHARES", 5)
    df = spark.range(0, 600_000, 1, 20).selectExpr(
        "0 AS k", "double(id) AS x", "if(id % 50 = 0, -1, id) AS item"
    )

    sketch_df = sketches.group_by_keys_and_partition(df).agg(
        sketches.distinct_sketch("item").alias("sketch")
    )
    assert sketch_df.agg(sketches.distinct_estimate("sketch")).first()[
        0
    ] == pytest.approx(588_001, rel=0.02)
    quantiles = sketches.approx_quantiles(
        df, "k", "x", {"median": 0.5, "top": 0.99}
    ).first()
    assert tuple(quantiles) == pytest.approx((0, 600_000, 300_000, 594_000), abs=600)
    (frequent,) = sketches.approx_frequent_values(df, "item", 0.01).collect()
    assert (frequent.item, frequent.total_count) == (-1, 600_000)
    assert frequent.estimated_count == pytest.approx(12_000, abs=1200)


@few_examples
@given(
    rows=st.lists(st.tuples(*[st.none() | st.integers(0, 2)] * 3), max_size=30),
    partitions=st.integers(1, 5),
)
def test_first_per_key_ignores_input_order_and_duplicates(frame, rows, partitions):
    def nulls_last(row):
        return [(value is None, value) for value in row]

    expected = {row[0]: row for row in sorted(rows, key=nulls_last, reverse=True)}
    duplicated_df = frame("k int, a int, b int", rows + rows[::-1]).repartition(
        partitions
    )
    assert_rows_equal(ranking.first_per_key(duplicated_df, ["k"]), expected.values())


@pytest.mark.parametrize("broadcast_groups", [1, 100])
def test_exact_median_matches_statistics_median(frame, monkeypatch, broadcast_groups):
    monkeypatch.setattr(ranking, "_BROADCAST_GROUPS", broadcast_groups)
    rng = random.Random(1)
    groups = {
        None: [rng.lognormvariate(0, 3) - 1 for _ in range(1000)],
        "crowded": [1 + rng.random() * 1e-9 for _ in range(501)],
        "mostly zero": [0.0] * 50 + [-0.0, -1.0, 5e-324, *map(float, range(1, 52))],
        "far apart": [-INF, -1e-300, 1e300, INF],
        "single": [7.0],
    }
    df = frame(
        "k string, x double",
        [(key, x) for key, values in groups.items() for x in [*values, None]],
    )
    actual = dict(ranking.exact_median(df, "k", "x").collect())
    assert actual == {key: statistics.median(values) for key, values in groups.items()}


def test_stratified_sample_has_exact_sizes_and_depends_only_on_seed(frame):
    sizes = {None: 1, "a": 10, "b": 11, "c": 5000}
    rows = [(key, number) for key, size in sizes.items() for number in range(size)]

    def draw_sample(input_rows, seed):
        return set(
            ranking.stratified_sample(
                frame("k string, n int", input_rows), "k", 10, seed
            ).collect()
        )

    sample = draw_sample(rows, 0)
    sample_sizes = Counter((row.k, row.group_size) for row in sample)
    assert sample_sizes == {(None, 1): 1, ("a", 10): 1, ("b", 11): 2, ("c", 5000): 500}
    assert 200 < sum(row.n >= 2500 for row in sample) < 300
    assert draw_sample(rows[::-1], 0) == sample != draw_sample(rows, 1)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize("hot", [[], ["hot", "unmatched"]])
def test_skew_join_matches_plain_join(frame, set_conf, how, hot):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": -1})
    left = frame(
        "k string, a int",
        [("hot", n % 7) for n in range(60)]
        + [("cold", 1), ("unmatched", 2), (None, 3)],
    )
    right = frame(
        "k string, b int",
        [("hot", 1), ("hot", 2), ("cold", 3), ("spare", 4), (None, 5)],
    )
    assert_rows_equal(
        skew_join(left, right, ["k"], how, hot), left.join(right, "k", how).collect()
    )


def test_skew_join_rejects_full_outer_join(frame):
    df = frame("k int", [])
    with pytest.raises(ValueError, match="full join"):
        skew_join(df, df, ["k"], "full")


def test_find_hot_keys_detects_skew_in_high_cardinality_column(spark):
    key_expr = (
        "CASE id % 6 WHEN 0 THEN -1 WHEN 1 THEN -2 WHEN 2 THEN NULL ELSE id END AS k"
    )
    keys_df = spark.range(120_000).selectExpr(key_expr)
    assert find_hot_keys(keys_df, "k") == [-2, -1]


@pytest.mark.parametrize("broadcast_groups", [0, 100])
def test_sigma_clipped_means_match_iterative_outlier_removal(
    frame, monkeypatch, broadcast_groups
):
    monkeypatch.setattr(clipping, "_BROADCAST_GROUPS", broadcast_groups)
    groups = {
        None: [1.0, 2.0] * 10 + [10.0**power for power in range(2, 8)],
        "constant": [0.1] * 3,
        "exactly on the limit": [1.0] * 9 + [11.0],
        "single": [5.0],
    }
    expected = []
    for key, values in groups.items():
        inliers, passes = values, -1
        while True:
            mean, stddev, passes = (
                statistics.mean(inliers),
                statistics.pstdev(inliers),
                passes + 1,
            )
            if all(abs(value - mean) <= 3 * stddev for value in inliers):
                break
            inliers = [value for value in inliers if abs(value - mean) <= 3 * stddev]
        expected.append(
            (key, len(values), statistics.mean(values), len(inliers), mean, passes)
        )

    df = frame(
        "k string, x double",
        [(key, value) for key, values in groups.items() for value in values],
    )
    assert expected[0][-1] == 6
    assert_rows_equal(clipping.sigma_clipped_means(df, "k", "x"), expected)


@pytest.mark.parametrize("edges_per_bucket", [1_000_000, 600])
def test_connected_components_handles_long_chain_star_and_random_edges(
    frame, edges_per_bucket
):
    rng = random.Random(2)
    edges = [
        *pairwise(range(900)),
        *[(1500, leaf) for leaf in range(1000, 1400)],
        (7000, 7000),
    ]
    edges += [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(200)
    ]
    root_by_node = lowest_connected([edge for edge in edges if edge[0] != edge[1]])
    sizes = Counter(root_by_node.values())
    actual = connected_components(frame("a int, b int", edges), edges_per_bucket)
    assert_rows_equal(
        actual, [(node, root, sizes[root]) for node, root in root_by_node.items()]
    )


def test_similar_pairs_match_brute_force_in_small_and_large_blocks(frame):
    rng = random.Random(3)

    def add_typos(word):
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(word) + 1)
            word = (
                word[:pos]
                + rng.choice(["", "a", "b", "é", "\U0001d49c"])
                + word[pos + rng.randrange(2) :]
            )
        return word or "a"

    def make_words(count, max_length):
        stems = [
            "".join(rng.choices("abc", k=rng.randint(1, max_length)))
            for _ in range(count // 12)
        ]
        return [add_typos(rng.choice(stems)) for _ in range(count)]

    blocks = {
        1: make_words(900, 14),
        2: make_words(60, 5),
        3: make_words(24, 120),
        4: ["same", "same"],
        5: ["same"],
    }
    assert len(set(blocks[1])) > 512
    rows = [
        (row_id, *entry)
        for row_id, entry in enumerate(
            (b, word) for b, words in blocks.items() for word in words
        )
    ]
    expected = [
        (left[0], right[0], left[1], distance)
        for left, right in combinations(rows, 2)
        if left[1] == right[1]
        and abs(len(left[2]) - len(right[2])) <= 2
        and (distance := edit_distance(left[2], right[2])) <= 2
    ]
    assert_rows_equal(
        find_similar_pairs(
            frame("id int, block int, word string", rows), "id", "block", "word"
        ),
        expected,
    )


@few_examples
@given(minutes=st.lists(st.integers(-60, 60), min_size=1, max_size=25))
def test_incremental_span_merge_matches_single_pass_sessionization(frame, minutes):
    gap = timedelta(minutes=10)
    times = [datetime(1970, 1, 1) + timedelta(minutes=minute) for minute in minutes]
    sessions = defaultdict(list)
    for prev_time, time in pairwise([None, *sorted(times)]):
        sessions[
            len(sessions) - (prev_time is not None and time - prev_time <= gap)
        ].append(time)

    def sessionize(batch):
        events = frame("k int, t timestamp_ntz", [(1, time) for time in batch])
        return merge_spans(
            aggregate_time_buckets(events, ["k"], "t", F.lit(2.0), gap), ["k"], gap
        )

    merged_df = merge_spans(
        sessionize(times[::2]).union(sessionize(times[1::2])), ["k"], gap
    )
    assert_rows_equal(
        merged_df, [(1, s[0], s[-1], len(s), 2.0 * len(s)) for s in sessions.values()]
    )


def test_preaggregation_applies_only_to_hot_keys(frame):
    cold_rows = [("cold", 1), ("cold", 1), (None, 1), (None, 1)]
    df = frame(
        "key string, value int", [("hot", 1), ("hot", 1), ("hot", 2), *cold_rows]
    )
    assert_rows_equal(
        preaggregate_hot_keys(df, "key", ["hot"], lambda hot_df: hot_df.distinct()),
        [("hot", 1), ("hot", 2), *cold_rows],
    )
