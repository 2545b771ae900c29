"""Test seeded sampling, assignment and defect injection for exact sizes, bias and partitioning independence."""

from collections import Counter, defaultdict
from dataclasses import replace
from itertools import combinations
from math import sqrt

import pytest
from pyspark.sql.functions import expr

from channelwise.operators import sampling
from channelwise.preparation.defects import STANDARD_DEFECTS, list_injected_defects
from channelwise.queries import base_preparation as queries
from channelwise.sources.store import Store
from channelwise.sources.tables import ParquetTables, create_small_table
from tests.support import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def large_dir(test_data):
    return str(test_data / "sf0.1")


@pytest.fixture(scope="module")
def unblocked(large_dir):
    cursor = run_sql(
        large_dir, "SELECT cod_cli FROM cadcli WHERE bloqueado = 0 ORDER BY cod_cli"
    )
    return [customer_id for (customer_id,) in cursor.fetchall()]


def group_records_by_defect(defects_df):
    ids_by_defect = defaultdict(set)
    for defect, record_id in defects_df.collect():
        ids_by_defect[defect].add(record_id)
    return ids_by_defect


def pool_draw(rows, seed):
    pool_df = rows.where("id < 20").selectExpr("id % 2 AS region", "id AS member")
    with_region_df = rows.withColumn("region", expr("id % 3"))
    return sampling.assign_from_pool(
        with_region_df, "id", pool_df, "region", "member", seed
    )


@pytest.mark.parametrize(
    "operator",
    [
        lambda rows, seed: sampling.sample_exact_size(rows, "id", 50, seed),
        lambda rows, seed: sampling.split_by_quota(rows, "id", {"a": 1, "b": 2}, seed),
        lambda rows, seed: rows.select(
            "id", sampling.weighted_choice("id", {"a": 1, "b": 2}, seed)
        ),
        pool_draw,
    ],
    ids=["sample", "quota", "weighted", "pool"],
)
def test_sampling_depends_on_seed_not_partitioning_or_row_order(spark, operator):
    single_partition_df = spark.range(0, 500, 1, 1)
    reversed_partitioned_df = spark.range(499, -1, -1, 7)
    baseline = sorted(operator(single_partition_df, 1).collect())
    assert sorted(operator(reversed_partitioned_df, 1).collect()) == baseline
    assert sorted(operator(single_partition_df, 2).collect()) != baseline


def test_customer_sample_has_exact_size_and_is_uniform(spark, large_dir, unblocked):
    sampled_ids = {
        row.customer_id
        for row in queries.eligible_customer_sample(spark, large_dir).collect()
    }
    assert len(sampled_ids) == 285
    quartile_counts = Counter(
        4 * i // len(unblocked)
        for i, code in enumerate(unblocked)
        if code in sampled_ids
    )
    assert quartile_counts.total() == 285
    assert all(0.12 <= quartile_counts[quartile] / 285 <= 0.38 for quartile in range(4))


def test_parallel_sampling_matches_small_sample_path(spark, monkeypatch):
    expected = sampling.sample_exact_size(spark.range(300), "id", 40, seed=3).collect()
    monkeypatch.setattr(sampling, "SMALL_SAMPLE", 10)
    assert_same_rows(
        sampling.sample_exact_size(spark.range(300), "id", 40, seed=3).collect(),
        expected,
    )
    assert sampling.sample_exact_size(spark.range(30), "id", 40, seed=3).count() == 30


def test_cohorts_have_exact_sizes_and_are_randomized(spark, large_dir, unblocked):
    cohorts = dict(queries.quota_split(spark, large_dir).collect())
    assert sorted(cohorts) == unblocked
    sizes = Counter(cohorts.values())
    total = len(unblocked)
    assert (sizes["ativo"], sizes["ativacao"]) == (22 * total // 75, 18 * total // 75)
    lower_half_counts = Counter(
        cohorts[customer_id] for customer_id in unblocked[: total // 2]
    )
    assert all(
        abs(lower_half_counts[cohort] - size / 2) <= 3 * sqrt(size)
        for cohort, size in sizes.items()
    )


def test_quota_split_avoids_floating_point_rounding_errors(spark):
    split_df = sampling.split_by_quota(
        spark.range(100), "id", {"a": 0.29, "none": 0, "b": 0.71}, seed=1
    )
    assert Counter(row.cohort for row in split_df.collect()) == {"a": 29, "b": 71}


@pytest.mark.parametrize("weights", [{}, {"a": 0}, {"a": 2, "b": -1}])
def test_weighted_choice_rejects_invalid_weights(weights):
    with pytest.raises(ValueError):
        sampling.weighted_choice("id", weights, seed=1)


def test_group_assignment_is_proportional_to_weights(spark, large_dir):
    groups = [
        group
        for _, group in sorted(
            queries.weighted_group_assignment(spark, large_dir).collect()
        )
    ]
    for subset in (groups, groups[: len(groups) // 2], groups[len(groups) // 2 :]):
        for group, weight in queries.GROUP_WEIGHTS.items():
            assert abs(subset.count(group) - weight * len(subset)) <= 4 * sqrt(
                weight * len(subset)
            )


@pytest.mark.parametrize("data", ["large_dir", "awkward_dir"])
def test_owners_are_assigned_uniformly_from_unblocked_home_branch_sellers(
    shuffling_spark, request, data
):
    data_dir = request.getfixturevalue(data)
    pools_sql = """SELECT cod_estabe, list(DISTINCT cod_vendedor) FROM vinest JOIN cadven USING (cod_vendedor)
               WHERE bloqueado = 0 AND cod_estabe IN (1, 2) GROUP BY ALL"""
    pools = dict(run_sql(data_dir, pools_sql).fetchall())
    home_branches = run_sql(
        data_dir, "SELECT cod_cli, list_position(['MG', 'GO'], cod_estado) FROM cadcli"
    ).fetchall()
    assignments = queries.owner_assignment(shuffling_spark, data_dir).collect()

    assert_same_rows([row[:2] for row in assignments], home_branches)
    assert all(
        row.pool_size == len(pools.get(row.branch_id, [])) for row in assignments
    )
    assert all(row.seller_id in pools.get(row.branch_id, [None]) for row in assignments)
    for branch, pool in pools.items():
        customer_counts = Counter(
            row.seller_id for row in assignments if row.branch_id == branch
        )
        mean = customer_counts.total() / len(pool)
        assert all(
            abs(customer_counts[seller] - mean) <= 5 * sqrt(mean) for seller in pool
        )


def test_defects_are_injected_independently_at_configured_rates(spark, large_dir):
    tables = ParquetTables(spark, large_dir)
    affected_ids = group_records_by_defect(
        list_injected_defects(tables, STANDARD_DEFECTS, seed=42)
    )
    row_counts = {name: tables[name].count() for name in ("cadcli", "movnfs")}

    def is_close(count, expected):
        return abs(count - expected) <= 2 + 4 * sqrt(expected)

    assert all(
        is_close(len(affected_ids[d.name]), d.rate * row_counts[d.table])
        for d in STANDARD_DEFECTS
    )
    for a, b in combinations(
        [defect for defect in STANDARD_DEFECTS if defect.table == "cadcli"], 2
    ):
        assert is_close(
            len(affected_ids[a.name] & affected_ids[b.name]),
            a.rate * b.rate * row_counts["cadcli"],
        )

    first, *others = STANDARD_DEFECTS
    high_rate_ids = group_records_by_defect(
        list_injected_defects(tables, [replace(first, rate=0.5), *others], seed=42)
    )
    assert high_rate_ids[first.name] > affected_ids[first.name]
    assert all(
        high_rate_ids[defect.name] == affected_ids[defect.name] for defect in others
    )


def test_corrupted_tables_differ_from_sources_only_by_injected_defects(
    spark, sample_dir, tmp_path
):
    affected_ids = group_records_by_defect(
        queries.defect_injection(spark, sample_dir, str(tmp_path))
    )
    sources = ParquetTables(spark, sample_dir)
    corrupted = Store(spark, str(tmp_path))

    def generate_expected_rows(table, **changes):
        for row in sources[table].collect():
            overrides = {
                column: value
                for defect, (column, value) in changes.items()
                if row[0] in affected_ids[defect]
            }
            yield tuple((row.asDict() | overrides).values())

    expected_customers = generate_expected_rows(
        "cadcli",
        null_status=("bloqueado", None),
        null_group=("cod_grpcli", None),
        orphan_city=("cod_cidade", 999),
    )
    assert_same_rows(corrupted["cadcli"].collect(), expected_customers)
    assert_same_rows(
        corrupted["movnfs"].collect(),
        generate_expected_rows("movnfs", undated=("dat_emissao", None)),
    )
    retained_rows = [
        row
        for row in generate_expected_rows("vinest")
        if row[0] not in affected_ids["no_assignment"]
    ]
    assert_same_rows(corrupted["vinest"].collect(), retained_rows)


def test_empty_pool_assigns_null_member(spark):
    input_df = create_small_table(spark, [(1, 1), (2, None)], "id bigint, region int")
    pool_df = create_small_table(spark, [], "region int, member bigint")
    assigned_df = sampling.assign_from_pool(
        input_df, "id", pool_df, "region", "member", seed=1
    )
    assert_same_rows(assigned_df.collect(), [(1, 1, 0, None), (2, None, 0, None)])
