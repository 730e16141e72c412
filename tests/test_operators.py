"""Tests that compare the generic operators against naive reference implementations."""

import datetime
from itertools import combinations, pairwise, product
from random import Random
from statistics import median

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from spendlens.operators.components import with_connected_component
from spendlens.operators.days import (
    collect_days_by_code,
    pack_daily_sums,
    explode_daily_sums,
)
from spendlens.operators.frames import MissingColumnError, rename_columns_strict
from spendlens.operators.joins import (
    join_matching_nulls,
    compute_salt_counts,
    salted_join,
    with_group_aggregates,
)
from spendlens.operators.ranks import compute_medians, rank_distinct_values
from spendlens.operators.running import (
    log_scale_block,
    running_max,
    running_min,
    running_sum,
    with_running_aggregates,
)
from spendlens.operators.similarity import (
    generate_candidate_pairs,
    fuzzy_match_names,
    build_single_edit_edges,
)
from tests.comparison import assert_rows
from tests.edits import edit_distance, mistyped
from tests.inputs import day


def collect_components(labelled_df) -> set[frozenset]:
    rows = labelled_df.groupBy("component").agg(F.collect_set("node")).collect()
    return {frozenset(members) for _, members in rows}


def reference_connected_components(nodes, edges) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node |= dict.fromkeys(merged, merged)
    return set(component_by_node.values())


def test_renaming_missing_column_raises(spark):
    with pytest.raises(MissingColumnError, match="lacks spend"):
        rename_columns_strict(spark.range(1), {"spend": "cost"})


def test_null_keys_match_only_in_null_safe_join(spark):
    left_df = spark.createDataFrame(
        [("a", 1), ("a", 2), ("b", 3), (None, 4)], "key string, n int"
    )
    right_df = spark.createDataFrame(
        [("a", "x"), (None, "y")], "key string, note string"
    )
    common_rows = [("a", 1, "x"), ("a", 2, "x"), ("b", 3, None)]
    assert_rows(
        join_matching_nulls(left_df, right_df, ["key"], "left"),
        [*common_rows, (None, 4, "y")],
    )
    assert_rows(
        salted_join(left_df, right_df, ["key"], ["n"], "left"),
        [*common_rows, (None, 4, None)],
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_unsalted_join_regardless_of_key_skew(spark, how):
    keys = (
        ["crowded"] * 900
        + [None] * 450
        + ["crowded and alone"] * 300
        + ["rare", "rare and alone"]
    )
    left_df = spark.createDataFrame(list(enumerate(keys)), "id int, key string")
    right_df = spark.createDataFrame(
        list(product(["crowded", None, "rare", "unused"], [1, 2, 2])),
        "key string, n int",
    )
    expected = join_matching_nulls(left_df, right_df, ["key"], how).collect()
    for salt_source_df in (left_df, right_df, left_df.limit(0)):
        salts = compute_salt_counts(salt_source_df, ["key"])
        assert_rows(
            salted_join(
                left_df, right_df, ["key"], ["id"], how, match_nulls=True, salts=salts
            ),
            expected,
        )


def test_salted_join_matches_int_and_bigint_keys(spark):
    df = spark.range(500).selectExpr("id", "int(id % 2) AS key")
    assert (
        salted_join(df, spark.range(3).selectExpr("id AS key"), ["key"], ["id"]).count()
        == 500
    )


def test_group_aggregates_match_unbounded_window(spark):
    rows = [*product(["large", None], [*range(200), None, 7]), ("single", None)]
    df = spark.createDataFrame(rows, "key string, n int")
    expected = df.withColumn(
        "total", F.sum("n").over(Window.partitionBy("key"))
    ).collect()
    assert_rows(with_group_aggregates(df, ["key"], ["n"], total=F.sum("n")), expected)


@pytest.mark.parametrize("block_days", [1, 7, 30])
def test_daily_sums_round_trip_through_pack_and_explode(spark, block_days):
    rng = Random(9)
    dates = [
        day("1969-11-01") + datetime.timedelta(rng.randrange(150)) for _ in range(200)
    ]
    rows = [(1, rng.choice("ab"), date, rng.choice([None, 0, -2, 5])) for date in dates]
    df = spark.createDataFrame(
        rows, "advertiser_id bigint, code string, report_date date, n bigint"
    )

    exploded_df = explode_daily_sums(
        pack_daily_sums(df, ["code"], "n", block_days), "n"
    ).select("code", "report_date", "n")
    assert_rows(
        exploded_df, df.fillna(0).groupBy("code", "report_date").sum("n").collect()
    )
    expected_days = [
        (1, code, sorted({date for _, row_code, date, _ in rows if row_code == code}))
        for code in "ab"
    ]
    assert_rows(collect_days_by_code(df), expected_days)


def test_running_aggregates_span_blocks_and_include_ties(spark):
    rng = Random(2)
    rows = [
        (rng.choice("aaab"), rng.randrange(200), rng.choice([None, -3, 1, 8, 20]))
        for _ in range(400)
    ]
    result = with_running_aggregates(
        spark.createDataFrame(rows, "key string, place int, value int"),
        ["key"],
        "place",
        F.floor(F.col("place") / 7),
        total=running_sum("value"),
        low=running_min("value"),
        high=running_max("value"),
    )

    def compute_expected(key, position):
        values = [
            value
            for row_key, row_pos, value in rows
            if row_key == key and row_pos <= position and value is not None
        ]
        return sum(values), min(values, default=None), max(values, default=None)

    assert_rows(result, [(*row, *compute_expected(*row[:2])) for row in rows])


def test_exclusive_running_max_returns_previous_value_at_any_magnitude(spark):
    values = [0.0, 1e-300, 0.5, 1.0, 1.0001, 1.0002, 2.0, 1e300]
    df = spark.createDataFrame(
        [("a", str(x), x) for x in values], "key string, label string, value double"
    )
    block = log_scale_block("value")
    result = with_running_aggregates(
        df, ["key"], "value", block, inclusive=False, before=running_max("value")
    )
    assert [row.before for row in result.orderBy("value").collect()] == [
        None,
        *values[:-1],
    ]


def test_medians_are_exact_for_odd_even_and_tied_groups(spark):
    rng = Random(3)
    groups = {
        size: [float(rng.randrange(1, 6)) for _ in range(size)] for size in range(1, 30)
    }
    df = spark.createDataFrame(
        [(key, x) for key, values in groups.items() for x in values],
        "key int, x double",
    )
    result = compute_medians(rank_distinct_values(df, ["key"], "x"), ["key"], "x")
    assert_rows(result, [(key, median(values)) for key, values in groups.items()])


def test_connected_components_on_chain_star_and_sparse_graphs(spark):
    rng = Random(4)
    nodes = [f"{number:04}" for number in range(900)]
    edges = [
        *pairwise(nodes[:300]),
        *((nodes[300], leaf) for leaf in nodes[301:600]),
        *(tuple(rng.choices(nodes[600:], k=2)) for _ in range(150)),
    ]
    invalid_edges = [(nodes[0], None), (None, nodes[300]), (nodes[5], nodes[5])]
    labelled_df = with_connected_component(
        spark.createDataFrame([(node,) for node in nodes], "node string"),
        "node",
        spark.createDataFrame(edges * 2 + invalid_edges, "one string, other string"),
    )
    assert collect_components(labelled_df) == reference_connected_components(
        nodes, edges
    )


def test_long_chain_converges_to_single_component(spark):
    nodes = spark.range(100_000).toDF("node")
    edges = nodes.filter("node > 0").selectExpr("node AS one", "node - 1 AS other")
    assert_rows(
        with_connected_component(nodes, "node", edges)
        .groupBy("component")
        .count()
        .select("count"),
        [(100_000,)],
    )


def test_single_edit_edges_yield_same_components_as_brute_force(spark):
    rng = Random(5)
    words = sorted(
        {"".join(rng.choices("ABC1", k=rng.randint(1, 8))) for _ in range(220)}
    )
    expected_edges = [
        pair for pair in combinations(words, 2) if edit_distance(*pair) == 1
    ]
    edges = build_single_edit_edges(
        spark.createDataFrame([(word,) for word in words], "word string"), "word"
    ).collect()
    assert all(edit_distance(*edge) <= 1 for edge in edges)
    assert reference_connected_components(
        words, edges
    ) == reference_connected_components(words, expected_edges)


@pytest.mark.parametrize(
    ("alphabet", "longest"), [("ab", 9), ("abé😀_", 14), ("abcdefgh_", 60)]
)
def test_fuzzy_match_finds_all_pairs_within_edit_distance(spark, alphabet, longest):
    rng = Random(6)
    targets = {
        "".join(rng.choices(alphabet, k=rng.randint(0, longest))) for _ in range(60)
    }
    queries = {
        mistyped(name, rng.randint(0, 3), alphabet, rng) for name in sorted(targets) * 8
    }
    distances = (
        (1, a, b, edit_distance(a, b))
        for a, b in product(queries, targets)
        if abs(len(a) - len(b)) <= 2
    )

    def make_names_df(names, scopes):
        return spark.createDataFrame(
            list(product(scopes, names)), "scope int, name string"
        )

    matches_df = fuzzy_match_names(
        make_names_df(queries, [1, 2]), make_names_df(targets, [1, 3]), ["scope"]
    )
    assert_rows(matches_df, [pair for pair in distances if pair[-1] <= 2])


def test_candidate_pairs_stay_bounded_for_templated_names(spark):
    def make_names_df(seed: int):
        rng = Random(seed)
        codes = {
            "".join(rng.choices("0123456789abcdefghijklmnopqrstuvwxyz", k=4))
            for _ in range(1000)
        }
        return spark.createDataFrame(
            [(1, f"p7{code}_brand_001_display_300x250") for code in codes],
            "scope int, name string",
        )

    queries = make_names_df(7)
    targets = make_names_df(8)
    assert (
        generate_candidate_pairs(queries, targets, ["scope"]).count()
        <= 3 * fuzzy_match_names(queries, targets, ["scope"]).count()
    )
