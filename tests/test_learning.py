"""Tests of the ML models: holdout accuracy, label leakage, recovery of simulated effects and reproducibility."""

from datetime import date, datetime
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from channelwise import BusinessModel
from channelwise.learning import linkage, outlook, scorecard, segments
from channelwise.learning.scorecard import Feature, Scorecard, cross_fit
from channelwise.queries import identities, predictions
from channelwise.queries.sql_terms import with_ctes
from channelwise.sources.store import Store
from channelwise.sources.tables import create_small_table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    append_check_digits,
    write_tables,
)

LABELS_SQL = {
    "adopted": """
        SELECT customer_id, max(is_channel) AS adopted FROM sales_history, anchor GROUP BY customer_id
        HAVING max(is_channel) FILTER (issue_date <= year_ago) = 0""",
    "stopped": """
        SELECT customer_id, bool_and(issue_date <= year_ago)::INT AS stopped FROM sales_history, anchor
        GROUP BY customer_id
        HAVING bool_or(issue_date > year_ago - INTERVAL 1 YEAR AND issue_date <= year_ago)""",
}
PROFILES_SQL = """
    SELECT customer_id, min(latest::DATE - issue_date) AS recency_days, count(*) AS invoices,
        sum(is_channel) AS channel_invoices, sum(amount) AS revenue
    FROM sales, anchor GROUP BY customer_id"""


def area_under_roc(labels, scores):
    positives = sum(labels)
    rank_sum = pd.Series(scores).rank()[np.array(labels) == 1].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


@pytest.mark.parametrize(
    ("query", "question", "least_area"),
    [
        (predictions.adoption_propensity, outlook.ADOPTION, 0.84),
        (predictions.lapse_risk, outlook.CHURN, 0.8),
    ],
    ids=["adoption", "lapse"],
)
def test_held_out_scores_meet_min_auc_and_are_calibrated(
    spark, test_data, tmp_path, query, question, least_area
):
    data_dir = str(test_data / "sf0.1")
    scored = query(spark, data_dir, str(tmp_path))
    assert_matches_sql(scored, data_dir, with_ctes(LABELS_SQL[question.label]))
    _, labels, scores = zip(*scored.collect())
    assert area_under_roc(labels, scores) >= least_area
    assert np.mean(scores) == pytest.approx(np.mean(labels), rel=0.05)

    store = Store(spark, str(tmp_path))
    metrics = store[outlook.QUALITY].first()
    assert metrics.examples == len(labels)
    assert metrics.area_under_roc == pytest.approx(
        area_under_roc(labels, scores), abs=0.002
    )
    current_scores = question.score_present(
        BusinessModel.read(spark, data_dir), store
    ).collect()
    assert len(current_scores) > len(labels) / 2 and all(
        0 < row.score < 1 for row in current_scores
    )


@pytest.mark.parametrize(
    "question", [outlook.ADOPTION, outlook.CHURN], ids=["adoption", "lapse"]
)
def test_features_do_not_leak_post_cutoff_data_or_blocked_flag(
    awkward_model, awkward_dir, question
):
    cutoff = lit(date(2025, 6, 29))
    tables = awkward_model.tables
    snapshot = {
        "movnfs": tables["movnfs"].where(col("dat_emissao").cast("date") <= cutoff),
        "portal_history": tables["portal_history"].where(col("exported_on") <= cutoff),
        "cadcli": tables["cadcli"].withColumn("bloqueado", lit(1)),
    }
    full_df, snapshot_df = (
        question.examples(model, cutoff)
        for model in (awkward_model, BusinessModel(snapshot))
    )
    assert_matches_sql(full_df, awkward_dir, with_ctes(LABELS_SQL[question.label]))
    assert_same_rows(
        full_df.drop(question.label).collect(),
        snapshot_df.drop(question.label).collect(),
    )


def test_scoring_rejects_model_trained_on_different_label(spark, example, tmp_path):
    store = Store(spark, str(tmp_path))
    store.commit(label=outlook.CHURN.label)
    with pytest.raises(ValueError, match="no model of who has adopted"):
        outlook.ADOPTION.score_present(example, store)


def compute_held_out_scores(spark, rows, partitions=2):
    examples = create_small_table(
        spark, rows, "id bigint, y int, x double, kind string"
    )
    _, scored = cross_fit(
        examples.repartition(partitions, "id"), "id", "y", ["x"], ["kind"]
    )
    return dict(scored.select("id", "score").collect())


def test_cross_fit_scores_are_deterministic_and_independent_of_own_label(spark):
    rng = Random(0)
    categories = ["a", "it's", None]
    rows = [
        (i, int(rng.random() < i / 200), i / 200, rng.choice(categories))
        for i in range(200)
    ]
    scores = compute_held_out_scores(spark, rows)
    assert compute_held_out_scores(spark, rows[::-1], partitions=3) == scores
    flipped_scores = compute_held_out_scores(
        spark, [(0, 1 - rows[0][1], *rows[0][2:]), *rows[1:]]
    )
    assert flipped_scores[0] == scores[0] and flipped_scores != scores


@pytest.mark.parametrize(
    ("newton_features", "max_passes", "converged"),
    [(1000, 100, True), (5, 100, True), (1000, 1, False)],
)
def test_twentieth_category_gets_its_own_weight(
    spark, monkeypatch, newton_features, max_passes, converged
):
    monkeypatch.setattr(scorecard, "NEWTON_FEATURES", newton_features)
    monkeypatch.setattr(scorecard, "MAX_PASSES", max_passes)
    rows = [(i, int(i % 10 == 0), i % 19) for i in range(950)] + [
        (1000 + i, 1, 19) for i in range(40)
    ]
    model, _ = cross_fit(
        create_small_table(spark, rows, "id bigint, y int, kind int"),
        "id",
        "y",
        [],
        ["kind"],
    )
    assert len(model.weights) == 20 and max(
        model.weights, key=model.weights.get
    ) == Feature("kind", "19")
    assert (
        Scorecard.from_table(model.to_table(spark)) == model
        and model.converged == converged
    )


def test_all_negative_labels_produce_small_nonzero_scores(spark):
    scores = compute_held_out_scores(spark, [(i, 0, None, None) for i in range(60)])
    assert all(0 < score < 0.05 for score in scores.values())


def test_segments_are_compact_persisted_and_reproducible(
    spark, shuffling_spark, sample_dir, tmp_path
):
    result = predictions.buyer_segments(spark, sample_dir, str(tmp_path))
    assert_matches_sql(result, sample_dir, with_ctes(PROFILES_SQL))
    rows = result.collect()
    recency, invoices, channel_invoices, revenue, segment = np.array(
        [row[1:] for row in rows], dtype=float
    ).T
    features = np.c_[
        np.log1p(recency),
        np.log1p(invoices),
        np.log1p(revenue.clip(0)),
        channel_invoices / invoices,
    ]
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    clusters = [features[segment == segment_id] for segment_id in range(5)]

    assert sum(map(len, clusters)) == len(rows) and all(map(len, clusters))
    assert (
        sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)
        <= 0.38 * (features**2).sum()
    )
    assert_same_rows(
        predictions.buyer_segments(shuffling_spark, sample_dir).collect(), rows
    )
    reassigned = segments.assign_segments(
        result.drop("segment"), Store(spark, str(tmp_path))
    )
    assert_same_rows(reassigned.collect(), rows)


def test_identical_buyers_share_one_segment(spark, tmp_path):
    profiles = spark.range(3).selectExpr(
        "id AS customer_id",
        "4 AS recency_days",
        "2 AS invoices",
        "0 AS channel_invoices",
        "-1.5 AS revenue",
    )
    assert [
        row.segment for row in segments.fit_segments(profiles, str(tmp_path)).collect()
    ] == [0, 0, 0]


def make_customer_row(customer_id, tax_id, name, city=1):
    return (customer_id, tax_id, name, None, city, "MG", 0, datetime(2020, 1, 1), None)


@pytest.mark.parametrize("monthly_gain", [0, 150])
def test_uplift_recovers_simulated_effect_despite_growth_and_self_selection(
    spark, tmp_path, monthly_gain
):
    # Large customers grow faster and adopt more often, so a naive comparison would find uplift even with no effect.
    rng, invoices = Random(0), []
    for code in range(900):
        base_amount, adoption_prob = rng.choice(
            [(100, 0.1), (1000, 0.3), (10_000, 0.5)]
        )
        adoption_month = rng.randint(6, 17) if rng.random() < adoption_prob else 99
        for month in range(24):
            amount = (
                base_amount * (1 + month / 100)
                + rng.gauss(0, 10)
                + monthly_gain * (month > adoption_month)
            )
            issued_at = datetime(2024 + month // 12, month % 12 + 1, 10)
            layout = "PORTAL" if month >= adoption_month else "EDI"
            invoices.append(
                (len(invoices), issued_at, code, 1, layout, amount, 1, "V", None)
            )
    customers = [make_customer_row(code, f"{code:014d}", "Shop") for code in range(900)]
    data_dir = write_tables(
        tmp_path, {"movnfs": invoices, "cadcli": customers, "portal_history": []}
    )

    rows = {
        row.adoption_cycle: row
        for row in predictions.channel_revenue_uplift(spark, data_dir).collect()
    }
    total = rows.pop("Total")
    assert (
        total.matched_adopters
        == sum(row.matched_adopters for row in rows.values())
        > 200
    )
    assert total.revenue_after - total.revenue_before > 6 * monthly_gain + 2000
    # Each adopter's change includes 12 monthly noise terms with standard deviation 10; its controls add more.
    adopter_std_error = 10 * (12 / total.matched_adopters) ** 0.5
    assert 0.8 * adopter_std_error < total.standard_error < 1.5 * adopter_std_error
    assert total.uplift == pytest.approx(6 * monthly_gain, abs=3 * total.standard_error)


def test_linkage_matches_corrupted_tax_ids_and_leaves_non_customers_unlinked(
    spark, tmp_path
):
    # All names and tax IDs are synthetic. A third of the customers are stores in the same chain.
    rng = Random(0)

    def make_company():
        words = ("".join(rng.choices("BCDFGLMNPRSTVAEIOU", k=6)) for _ in range(2))
        return (
            append_check_digits(f"{rng.randrange(10**7, 10**8)}0001"),
            f"FARMÁCIA {' '.join(words)} LTDA",
        )

    def perturb_name(name):
        return rng.choice(
            [name, name.title(), name.removesuffix(" LTDA"), name[:10] + name[11:]]
        )

    def make_user(tax_id, name, city):
        return (tax_id, name, f"City {city}", "MG", "Sim", "Sim")

    customers = [
        make_customer_row(code, *make_company(), rng.randrange(20))
        for code in range(600)
    ]
    customers += [
        make_customer_row(code, make_company()[0], "REDE POPULAR", code % 20)
        for code in range(600, 900)
    ]
    users = [
        make_user(row[1], perturb_name(row[2]), row[4]) for row in customers[100:700]
    ]
    expected = {make_user(None, "REDE POPULAR", 3): None}
    for code, tax_id, name, _, city, *_ in customers[:100]:
        mistyped_id = tax_id[:4] + str(9 - int(tax_id[4])) + tax_id[5:]
        corrupted_id = rng.choice([None, "pending", tax_id[2:], mistyped_id])
        expected[make_user(corrupted_id, perturb_name(name), city)] = code
        expected[make_user(*make_company(), city)] = None
    # Only the truncated tax ID distinguishes these stores from others in the same chain and city.
    expected |= {
        make_user(tax_id[3:], name, city): code
        for code, tax_id, name, _, city, *_ in customers[800:]
    }
    # A user with the same name but a different valid tax ID and city is a different company.
    expected |= {
        make_user(make_company()[0], row[2], row[4] + 1): None for row in customers[:30]
    }
    cities = [(city, "MG", f"City {city}") for city in range(20)]
    tables = {
        "cadcli": customers,
        "cadcid": cities,
        "portal_export": [*users, *expected],
    }
    data_dir = write_tables(tmp_path, tables)

    rows = identities.learned_customer_linkage(
        spark, data_dir, str(tmp_path / "model")
    ).collect()
    links = {
        (*row[:4], "Sim", "Sim"): row.customer_id if row.is_linked else None
        for row in rows
    }
    assert len(rows) == len(expected)
    assert sum(links[row] != code for row, code in expected.items()) <= 2
    (tie,) = [row for row in rows if row.cnpj is None and row.nome == "REDE POPULAR"]
    assert (tie.is_linked, tie.is_ambiguous, tie.tied_customers) == (0, 1, 15)

    metrics = {
        row.damage: row
        for row in Store(spark, str(tmp_path / "model"))[
            linkage.HOLDOUT_METRICS
        ].collect()
    }
    total = metrics.pop("Total")
    assert set(metrics) == {
        "hidden",
        "mistyped",
        "cut",
        "decoy",
    } and total.known_links < 0.7 * len(users)
    assert total.linked == sum(row.linked for row in metrics.values())
    assert (
        total.precision > 0.97 and total.recall > 0.85 and metrics["cut"].recall > 0.97
    )
