"""Tests that evaluate the trained models on held-out data."""

import math

import numpy as np
from pyspark.sql.functions import col

from leadloom.catalog import QUERIES
from leadloom.operators.classification import is_converted
from leadloom.plans.models.lookalikes import score_lookalikes
from leadloom.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    make_crm_row,
    day,
    make_ga4_record,
    rows_of,
    select,
    write_warehouse,
)


def area_under_curve(positive_scores, negative_scores):
    differences = np.subtract.outer(positive_scores, negative_scores)
    return (differences > 0).mean() + (differences == 0).mean() / 2


def make_visit(user, campaign=None, loaded=1, **overrides):
    record = make_ga4_record(user, "2025-02-28", campaign, **overrides)
    return {"folder_account": "north", "load_date": day(loaded), **record}


def test_propensity_predicts_conversions_in_next_snapshot(spark, medium_dir):
    scores = dict(QUERIES["conversion_propensity"](spark, medium_dir).collect())
    outcomes = select(
        medium_dir,
        """SELECT crm_id, bool_or(list_contains(converted_statuses, status))
           FROM checked_rows, newest_rules WHERE origin = 'current' GROUP BY crm_id""",
    )
    positive_scores = [
        scores[crm_id]
        for crm_id, converted in outcomes
        if crm_id in scores and converted
    ]
    negative_scores = [
        scores[crm_id]
        for crm_id, converted in outcomes
        if crm_id in scores and not converted
    ]
    assert len(positive_scores) >= 20
    assert area_under_curve(positive_scores, negative_scores) >= 0.85
    assert 0.5 <= sum(positive_scores + negative_scores) / len(positive_scores) <= 2


def test_propensity_scores_exactly_the_open_leads_in_latest_snapshot(
    spark, awkward_dir
):
    result_df = QUERIES["conversion_propensity"](spark, awkward_dir)
    open_leads = select(
        awkward_dir,
        """SELECT crm_id FROM classified_rows
           WHERE snapshot_date = (SELECT max(snapshot_date) FROM snapshots)
             AND is_newest AND reason IS NULL AND crm_id <> '' AND class <> 'CONVERTED'""",
    )
    assert_same_rows(
        result_df.filter("probability BETWEEN 0 AND 1").select("crm_id"), open_leads
    )


def test_propensity_uses_only_visits_loaded_by_snapshot_date(spark, tmp_path):
    history = []
    visits = [make_visit("before", loaded=10), make_visit("after", loaded=11)]
    for n in range(60):
        outcome = "won" if n % 2 else "new"
        history.append(make_crm_row(n, f"u{n}", f"L{n}", snapshot_date=day(3)))
        history.append(
            make_crm_row(100 + n, f"u{n}", f"L{n}", outcome, snapshot_date=day(10))
        )
        visits += [make_visit(f"u{n}", loaded=2)] * (n % 2)
    for n, user in enumerate(["before", "after", "never"], 200):
        history.append(make_crm_row(n, user, user, snapshot_date=day(10)))
    data_dir = write_warehouse(tmp_path, crm_history=history, ga4_sessions=visits)
    scores = dict(QUERIES["conversion_propensity"](spark, data_dir).collect())
    assert scores["after"] == scores["never"] < 0.2 < 0.8 < scores["before"]


def test_product_prediction_is_correct_for_most_held_out_leads(spark, medium_dir):
    result_df = QUERIES["product_interest_prediction"](spark, medium_dir)
    expected = select(
        medium_dir,
        """SELECT user_id, product_interest FROM leads
           WHERE user_id IN (SELECT analytics_user_id
                             FROM feed_rows JOIN campaigns USING (campaign_name))
             AND (product_interest = ''
                  OR line_id % 5 = 0 AND product_interest IN (SELECT product FROM campaigns))""",
    )
    assert_same_rows(
        result_df.drop("predicted_product"),
        [(user, label != "") for user, label in expected],
    )
    predictions = dict(result_df.drop("held_out").collect())
    is_correct = [predictions[user] == label for user, label in expected if label]
    assert len(is_correct) >= 100
    assert np.mean(is_correct) >= 0.65


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    tables = {
        "campaigns": [("ride", "search", "bike"), ("stay", "search", "home")],
        "ga4_sessions": [make_visit("held", "ride"), make_visit("taught", "stay")],
    }
    held_out_lead = make_crm_row(5, "held", product_interest="bike")
    training_lead = make_crm_row(6, "taught", product_interest="home")
    for leads, expected_product in [
        ([held_out_lead], None),
        ([held_out_lead, training_lead], "home"),
    ]:
        data_dir = write_warehouse(tmp_path, crm_leads=leads, **tables)
        result_df = QUERIES["product_interest_prediction"](spark, data_dir)
        assert rows_of(result_df) == [("held", True, expected_product)]


def test_segments_are_compact_and_cover_every_visitor(spark, medium_dir):
    result_df = QUERIES["visitor_segments"](spark, medium_dir)
    expected_features = select(
        medium_dir,
        """SELECT analytics_user_id, count(*), count(DISTINCT day),
                  count(nullif(campaign_name, '')) / count(*), avg((source_system = 'ga4')::INT)
           FROM feed_rows WHERE analytics_user_id <> '' GROUP BY 1""",
    )
    assert_same_rows(result_df.drop("segment"), expected_features)

    matrix = np.array([row[1:] for row in result_df.collect()])
    features, segments = np.c_[np.log1p(matrix[:, :2]), matrix[:, 2:4]], matrix[
        :, 4
    ].astype(int)
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(segments) == set(range(5))
    centroids = np.array(
        [features[segments == segment_id].mean(axis=0) for segment_id in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert ((features - centroids[segments]) ** 2).sum() <= 0.42 * (features**2).sum()
    assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.9


def test_visitors_with_identical_features_share_one_segment(spark, tmp_path):
    data_dir = write_warehouse(
        tmp_path, ga4_sessions=[make_visit(user) for user in ("a", "b", " ", "")]
    )
    assert (
        rows_of(QUERIES["visitor_segments"](spark, data_dir), "segment") == [(0,)] * 3
    )


def test_lookalikes_rank_non_crm_visitors_by_similarity_to_converted_leads(
    spark, tmp_path
):
    leads = [make_crm_row(n, f"won{n}", status="won") for n in range(30)]
    leads += [
        make_crm_row(100 + n, f" lost{n}", status="lost", score="x") for n in range(30)
    ]
    visits = [make_visit(f"won{n}", "spring") for n in range(30)]
    visits += [
        make_visit(f"lost{n}", "winter", source_medium="mail") for n in range(30)
    ]
    visits += [
        make_visit("twin", "spring"),
        make_visit("cousin", "winter"),
        make_visit(None, "spring"),
    ]
    visits += [make_visit("stranger", "winter", source_medium="mail")]
    data_dir = write_warehouse(tmp_path, crm_leads=leads, ga4_sessions=visits)
    ranking = sorted(QUERIES["lookalike_visitors"](spark, data_dir).collect())
    assert [row[:2] for row in ranking] == [(1, "twin"), (2, "cousin"), (3, "stranger")]
    assert ranking[0].top_trait == "campaign: spring"


def test_lookalikes_cover_every_non_crm_visitor(spark, awkward_dir):
    ranking = sorted(QUERIES["lookalike_visitors"](spark, awkward_dir).collect())
    non_crm_visitors = select(
        awkward_dir,
        """SELECT analytics_user_id FROM feed_rows WHERE analytics_user_id <> ''
           EXCEPT SELECT user_id FROM checked_rows WHERE origin = 'current'""",
    )
    assert sorted((row.analytics_user_id,) for row in ranking) == sorted(
        non_crm_visitors
    )
    assert [row.rank for row in ranking] == list(range(1, len(non_crm_visitors) + 1))
    scores = [row.score for row in ranking]
    assert all(map(math.isfinite, scores)) and scores == sorted(scores, reverse=True)


def test_lookalikes_score_held_out_converted_leads_above_other_visitors(
    spark, sample_data
):
    warehouse = Warehouse(spark, str(sample_data / "sf0.1"))
    converted_df = warehouse.leads().filter(is_converted(warehouse.rules()))
    is_seed = dict(
        converted_df.select("analytics_user_id", col("line_id") % 2 == 0).collect()
    )
    seeds_df = converted_df.filter("line_id % 2 = 0").select("analytics_user_id")
    scored_rows = score_lookalikes(warehouse.sessions(), seeds_df).collect()
    held_out_scores = [
        row.score for row in scored_rows if is_seed.get(row.analytics_user_id) is False
    ]
    other_scores = [
        row.score for row in scored_rows if row.analytics_user_id not in is_seed
    ]
    assert area_under_curve(held_out_scores, other_scores) > 0.6
