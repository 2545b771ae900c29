"""Tests of the DataFrame operators against brute-force results, with one hot key in a third of the rows."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import desc, lpad, spark_partition_id

from channelwise.operators import components, joins, near_match
from channelwise.operators.calibration import scale_to_targets
from channelwise.operators.joins import lookup_join, skew_join, semi_join
from channelwise.operators.narrowing import downcast_integral_columns
from channelwise.operators.ranking import add_row_numbers, rank_by_count
from channelwise.sources.tables import create_small_table
from tests.support import assert_same_rows, edit_distance, find_connected_components


@pytest.fixture(scope="module")
def wide_spark(spark):
    """A session with auto-broadcast and partition coalescing disabled, so that partition skew is observable."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "24")
    return session


def create_skewed_df(session, hot_key):
    return session.range(0, 12_000, 1, 24).selectExpr(
        "id", f"int(if(id % 3 = 0, {hot_key}, id % 997)) AS k"
    )


def largest_partition_share(df):
    sizes = [row[1] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(wide_spark, how):
    # The lookup table has duplicate keys, missing keys and a wider join key type than the left side.
    lookup = wide_spark.range(900).selectExpr("id % 600 AS k", "id AS found")
    df = create_skewed_df(wide_spark, 7)
    assert_same_rows(
        lookup_join(df, lookup, ["k"], how).collect(),
        df.join(lookup, "k", how).collect(),
    )


@pytest.mark.parametrize(
    ("hot_key", "spread_by"), [("7", "id"), ("7", None), ("NULL", None)]
)
def test_lookup_join_distributes_hot_key_across_partitions(
    wide_spark, hot_key, spread_by
):
    df = create_skewed_df(wide_spark, hot_key)
    lookup = wide_spark.range(997).selectExpr("int(id) AS k")
    assert largest_partition_share(df.join(lookup, "k", "left")) > 1 / 3
    assert (
        largest_partition_share(lookup_join(df, lookup, ["k"], spread_by=spread_by))
        < 1 / 8
    )


def test_skew_join_distributes_hot_keys_from_both_sides(wide_spark):
    left = create_skewed_df(wide_spark, 7)
    right = create_skewed_df(wide_spark, 8).withColumnRenamed("id", "other_id")
    joined = skew_join(left, right, ["k"])
    expected = left.join(right, "k")
    assert_same_rows(joined.collect(), expected.collect())
    for hot_key in (7, 8):
        assert (
            joined.select("k", spark_partition_id())
            .distinct()
            .where(f"k = {hot_key}")
            .count()
            > 8
        )


def test_lookup_join_distributes_hot_key_from_single_input_partition(wide_spark):
    df = wide_spark.range(0, 12_000, 1, 3).selectExpr(
        "id", "if(id < 4000, 7, id % 997) AS k"
    )
    assert (
        largest_partition_share(lookup_join(df, wide_spark.range(997).toDF("k"), ["k"]))
        < 1 / 8
    )


def test_skew_join_is_correct_and_balanced_when_key_is_hot_on_both_sides(wide_spark):
    left = wide_spark.range(0, 600, 1, 3).selectExpr("id", "if(id < 200, -1, id) AS k")
    right = left.withColumnRenamed("id", "other_id")
    joined = skew_join(left, right, ["k"])
    assert_same_rows(joined.collect(), left.join(right, "k").collect())
    assert largest_partition_share(joined) < 1 / 7


@pytest.mark.parametrize(
    ("width", "threshold", "is_broadcast"),
    [(10, "1", True), (100, "1", False), (10, "-1", False)],
)
def test_semi_join_broadcasts_keys_only_within_size_limit(
    spark, monkeypatch, width, threshold, is_broadcast
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 5000)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    df = create_skewed_df(session, 7).withColumn("key", lpad("k", width, "0"))
    matched = semi_join(
        df, session.range(50).selectExpr(f"lpad(id % 10, {width}, '0') AS key")
    )
    assert_same_rows(matched.collect(), df.where("k < 10").collect())
    assert (
        "BroadcastHashJoin" in matched._jdf.queryExecution().executedPlan().toString()
    ) == is_broadcast


def test_row_numbers_and_running_totals_span_partitions(wide_spark):
    rng = Random(0)
    rows = [
        (rng.choice([None, None, "a", f"s{i % 40}"]), rng.randint(-9, 9), i)
        for i in range(3000)
    ]
    df = create_small_table(
        wide_spark, rows, "owner string, amount bigint, id int"
    ).repartition(5)

    expected = []
    positions = Counter()
    totals = Counter()
    for owner, amount, row_id in sorted(rows, key=lambda row: (-row[1], row[2])):
        positions[owner] += 1
        totals[owner] += amount
        expected.append((owner, amount, row_id, positions[owner], totals[owner]))
    numbered = add_row_numbers(
        df, [desc("amount"), "id"], ["owner"], {"so_far": "amount"}
    )
    assert_same_rows(numbered.collect(), expected)


def test_row_numbering_distributes_identical_rows_across_partitions(wide_spark):
    duplicates = wide_spark.range(0, 6000, 1, 24).selectExpr(
        "string(id div 6000) AS name"
    )
    numbered = add_row_numbers(duplicates, ["name"])
    assert sorted(row.position for row in numbered.collect()) == list(range(1, 6001))
    assert largest_partition_share(numbered) < 1 / 4


def test_tied_counts_share_a_rank(spark):
    rows = [("a", 5), ("a", 5), ("a", 2), ("a", 0), (None, 1), (None, 3)]
    ranked = rank_by_count(
        create_small_table(spark, rows, "state string, n bigint"),
        "n",
        ["state"],
        "rank",
    )
    assert_same_rows(
        ranked.collect(), [(*row, rank) for row, rank in zip(rows, [1, 1, 3, 4, 2, 1])]
    )


@pytest.mark.parametrize("crowded_block", [0, 3, 1000])
def test_fuzzy_matches_equal_all_pairs_within_two_edits(
    spark, monkeypatch, crowded_block
):
    monkeypatch.setattr(near_match, "CROWDED_BLOCK", crowded_block)
    rng = Random(crowded_block)

    def apply_random_edits(text):
        for _ in range(rng.randint(0, 3)):
            index = rng.randint(0, len(text))
            text = (
                text[:index]
                + rng.choice(["", "A", "Z"])
                + text[index + rng.randint(0, 1) :]
            )
        return text

    texts = [
        "".join(rng.choices("ABC", k=length)) for length in range(26) for _ in range(6)
    ]
    texts += [f"CHAINSTORE{number:03d}LTDA" for number in range(0, 300, 7)]
    references = [(rng.choice(["MG", "MG", "GO", None]), text) for text in texts]
    probes = [(state, apply_random_edits(text)) for state, text in references * 2] + [
        ("MG", None),
        ("MG", "A" * 2000),
    ]

    expected = {
        (state, text, ref_text, distance)
        for state, text in probes
        for ref_state, ref_text in references
        if state
        and state == ref_state
        and text
        and ref_text
        and abs(len(text) - len(ref_text)) <= 2
        if (distance := edit_distance(text, ref_text)) <= 2
    }
    dfs = (
        create_small_table(spark, rows, "state string, text string")
        for rows in (probes, references)
    )
    assert_same_rows(
        near_match.find_fuzzy_matches(*dfs, within=["state"]).collect(), expected
    )


def test_connected_components_handles_long_chains(spark):
    rng = Random(0)
    chain_nodes = rng.sample(range(-100, 100), 120)
    star_edges = [(leaf, 2**62) for leaf in range(1000, 1150)]
    random_edges = [tuple(rng.sample(range(2000, 2300), 2)) for _ in range(130)]
    edges = [
        *zip(chain_nodes, chain_nodes[1:]),
        *star_edges,
        *random_edges,
        *random_edges[:5],
    ]
    result = components.connected_components(
        create_small_table(spark, edges, "a bigint, b bigint")
    )
    assert_same_rows(result.collect(), find_connected_components(edges).items())


def test_calibration_meets_targets_and_skips_unscalable_groups(spark):
    rows = [("up", 1.0), ("up", 3.0), ("loss", -2.0), ("other", 1.0), (None, 4.0)]
    df = create_small_table(spark, rows, "g string, v double")

    def collect_scaled_amounts(baseline):
        amounts = scale_to_targets(
            df, "v", "g", {"up": 40, "loss": 9, "absent": 5}, baseline
        )
        return [row[0] for row in df.select(amounts).collect()]

    assert collect_scaled_amounts(["up"]) == [10, 30, -2, 8, 32]
    assert collect_scaled_amounts(["absent"]) == [10, 30, -2, 1, 4]


def test_columns_are_downcast_only_when_lossless(spark):
    rows = [
        (9000.0, 1.0, None, 1.0, 1.0, 1.0),
        (None, 1.5, None, float("nan"), 2.0**63, float("inf")),
    ]
    schema = "code double, amount double, unset double, nan double, huge double, endless double"
    result = downcast_integral_columns(create_small_table(spark, rows, schema))
    assert [name for name, data_type in result.dtypes if data_type == "bigint"] == [
        "code"
    ]
    assert [row.code for row in result.collect()] == [9000, None]
