"""Test fitted clusters against brute-force reference implementations."""

import random
from itertools import pairwise

import numpy as np
import pytest

from ebbwatch.functions import kmeans
from ebbwatch.functions.segments import FAMILIES, FAMILY_COLUMNS
from ebbwatch.operators import (
    cluster_quality,
    feature_clusters,
    labels,
    tenure_clusters,
)
from ebbwatch.operators.risk import RiskScorer
from ebbwatch.plans import clustering
from ebbwatch.plans.shared_sql import segment_members_sql
from ebbwatch.sources.tables import read_table
from tests import brute_force
from tests.comparing import assert_same_rows, table_to_rows, run_sql
from tests.tables import frame, make_subscriber

FAMILY_QUERIES = {
    "demographic": clustering.cluster_risk_demographic,
    "charge": clustering.cluster_risk_charge,
    "contract": clustering.cluster_risk_contract,
    "payment": clustering.cluster_risk_payment,
    "services": clustering.cluster_risk_services,
}


def assert_valid_clusters(clusters, data_dir, k, slack):
    """Assert that the clusters are disjoint ranges covering each segment, with at most `slack`
    times the minimum squared error."""
    segments = brute_force.group_customers_by_segment(data_dir)
    assert {(cluster.family, cluster.segment) for cluster in clusters} == set(segments)
    for segment, customers in segments.items():
        segment_clusters = [
            cluster
            for cluster in clusters
            if (cluster.family, cluster.segment) == segment
        ]
        segment_clusters.sort(key=lambda cluster: cluster.center)
        assert [cluster.cluster_no for cluster in segment_clusters] == list(
            range(len(segment_clusters))
        )
        assert len(segment_clusters) <= k
        assert all(
            low.cluster_to < high.cluster_from
            for low, high in pairwise(segment_clusters)
        )
        assert sum(cluster.customers for cluster in segment_clusters) == len(customers)
        error = 0
        for cluster in segment_clusters:
            members = [
                c
                for c in customers
                if cluster.cluster_from <= c[0] <= cluster.cluster_to
            ]
            months, churns = zip(*members)
            assert (cluster.cluster_from, cluster.cluster_to) == (
                min(months),
                max(months),
            )
            assert cluster.customers == len(months)
            assert cluster.center == pytest.approx(np.mean(months))
            assert cluster.churn_rate == brute_force.churn_rate(churns)
            assert cluster.risk_label == brute_force.risk_label(churns)
            error += brute_force.squared_error(months)
        assert (
            error
            <= slack
            * brute_force.min_squared_errors([row[0] for row in customers], k)[-1]
        )


def test_fitted_clusters_are_optimal(spark, data_dir):
    clusters = clustering.fit_segment_models(spark, data_dir).collect()
    assert_valid_clusters(clusters, data_dir, 30, slack=1 + 1e-9)


def test_fit_is_unchanged_when_segments_exceed_task_limit(spark, odd_dir, monkeypatch):
    uniform_rows = [
        make_subscriber(months_subscribed=months, amount_services=9)
        for months in range(300, 347)
    ]
    customers = read_table(spark, odd_dir, "subscribers").union(
        frame(spark, "subscribers", uniform_rows)
    )
    expected = sorted(table_to_rows(tenure_clusters.fit(customers, k=5)))
    monkeypatch.setattr(tenure_clusters, "TENURES_PER_TASK", 16)
    assert sorted(table_to_rows(tenure_clusters.fit(customers, k=5))) == expected


def test_seeded_refits_are_unchanged_when_segments_exceed_task_limit(
    spark, sample_dir, monkeypatch
):
    customers = read_table(spark, sample_dir, "subscribers")
    expected = table_to_rows(
        cluster_quality.find_unstable_labels(customers, seeds=(1, 2, 3), k=5)
    )
    assert expected
    monkeypatch.setattr(tenure_clusters, "TENURES_PER_TASK", 16)
    assert_same_rows(
        cluster_quality.find_unstable_labels(customers, seeds=(1, 2, 3), k=5), expected
    )


def test_fit_does_not_depend_on_partitioning(spark, sample_dir):
    customers = read_table(spark, sample_dir, "subscribers")
    single_partition, multi_partition = (
        sorted(table_to_rows(tenure_clusters.fit(customers.repartition(n))))
        for n in (1, 7)
    )
    assert single_partition == multi_partition


def test_fitted_centers_can_serve_as_stored_centers(spark, odd_dir):
    customers = read_table(spark, odd_dir, "subscribers")
    fitted = tenure_clusters.fit(customers).checkpoint()
    columns = [
        "center_id",
        "cluster_from",
        "cluster_to",
        "customers",
        "churn_rate",
        "risk_label",
    ]
    assert_same_rows(
        labels.label_centers(customers, fitted).select(columns), fitted.select(columns)
    )


def test_fitted_clusters_score_unseen_tenures(spark):
    train_rows = [
        make_subscriber(months_subscribed=10, churn=1),
        make_subscriber(months_subscribed=501),
    ]
    scorer = RiskScorer(tenure_clusters.fit(frame(spark, "subscribers", train_rows)))
    unseen_rows = [
        make_subscriber(months_subscribed=months)
        for months in (-9, 255, 256, 2**31 - 1, None)
    ]
    scored = scorer.score_active(frame(spark, "subscribers", unseen_rows))
    expected = [(-9, 5), (255, 5), (256, 0), (2**31 - 1, 0), (None, 0)]
    assert_same_rows(scored.select("months_subscribed", "risk_points"), expected)


@pytest.mark.parametrize("family", FAMILIES)
def test_active_customers_get_the_label_of_their_fitted_range(spark, odd_dir, family):
    clusters = tenure_clusters.fit(
        read_table(spark, odd_dir, "subscribers"), [family]
    ).collect()
    active_sql = f"""
        SELECT segment, customer_id, {", ".join(FAMILY_COLUMNS[family])}, months_subscribed
        FROM {segment_members_sql("subscribers")}
        WHERE family = '{family}' AND churn = 0 AND months_subscribed IS NOT NULL"""
    expected = [
        (
            *row,
            cluster.cluster_from,
            cluster.cluster_to,
            cluster.churn_rate,
            cluster.risk_label,
        )
        for segment, *row in table_to_rows(run_sql(active_sql, odd_dir))
        for cluster in clusters
        if cluster.segment == segment
        and cluster.cluster_from <= row[-1] <= cluster.cluster_to
    ]
    assert_same_rows(FAMILY_QUERIES[family](spark, odd_dir), expected)


def test_family_without_customers_gets_no_labels(spark, empty_dir):
    assert clustering.cluster_risk_charge(spark, empty_dir).isEmpty()


def expected_min_errors(data_dir, max_k):
    return [
        (*segment, k, len(customers), error)
        for segment, customers in brute_force.group_customers_by_segment(
            data_dir
        ).items()
        for k, error in enumerate(
            brute_force.min_squared_errors([c[0] for c in customers], max_k), 1
        )
    ]


def test_elbow_reports_minimum_squared_errors(spark, data_dir):
    elbow = clustering.cluster_count_elbow(spark, data_dir)
    assert_same_rows(elbow, expected_min_errors(data_dir, 30))


def test_elbow_is_exact_when_segments_exceed_task_limit(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(tenure_clusters, "TENURES_PER_TASK", 16)
    elbow = cluster_quality.compute_min_squared_errors(
        read_table(spark, odd_dir, "subscribers"), max_k=6
    )
    assert_same_rows(elbow, expected_min_errors(odd_dir, 6))


def expected_refined_centers(data_dir):
    stored = table_to_rows(run_sql("FROM tenure_centers", data_dir))
    segments = brute_force.group_customers_by_segment(data_dir)
    expected = []
    for segment in {row[1:3] for row in stored}:
        initial_centers = {row[0]: row[3] for row in stored if row[1:3] == segment}
        centers, groups, iterations = brute_force.run_lloyd(
            [row[0] for row in segments[segment]], initial_centers
        )
        expected += [
            (key, *segment, centers[key], len(groups[key]), iterations)
            for key in centers
        ]
    return expected


def test_refined_centers_match_lloyds_algorithm(spark, data_dir):
    refined = clustering.refine_stored_centers(spark, data_dir)
    assert_same_rows(refined, expected_refined_centers(data_dir))


def test_refinement_is_unchanged_when_segments_exceed_task_limit(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(tenure_clusters, "TENURES_PER_TASK", 16)
    refined = clustering.refine_stored_centers(spark, odd_dir)
    assert_same_rows(refined, expected_refined_centers(odd_dir))


def test_finds_labels_that_differ_between_seeds(spark, data_dir):
    risk_points = {}
    for segment, customers in brute_force.group_customers_by_segment(data_dir).items():
        tenures = [months for months, _ in customers]
        for seed in cluster_quality.SEEDS:
            histogram = np.unique(np.array(tenures, float), return_counts=True)
            initial_centers = dict(
                enumerate(kmeans.init_kmeans_plus_plus(*histogram, 30, seed))
            )
            for group in map(
                set, brute_force.run_lloyd(tenures, initial_centers)[1].values()
            ):
                label = brute_force.risk_label(
                    [row[1] for row in customers if row[0] in group]
                )
                for months in group:
                    risk_points.setdefault((*segment, months), []).append(
                        int(label == "Risk")
                    )

    active_sql = f"""
        SELECT customer_id, months_subscribed, list([family, segment])
        FROM {segment_members_sql("(SELECT *, row_number() OVER (ORDER BY s) AS row_id FROM subscribers s)")}
        WHERE churn = 0 AND months_subscribed IS NOT NULL
        GROUP BY row_id, customer_id, months_subscribed"""
    tiers = ["No risk", "Low risk", "Low risk", "Medium risk", "High risk", "High risk"]
    expected = []
    for customer_id, months, segments in table_to_rows(run_sql(active_sql, data_dir)):
        by_family = {
            family: risk_points[family, segment, months] for family, segment in segments
        }
        unstable_families = ",".join(
            name for name in FAMILIES if len(set(by_family.get(name, []))) > 1
        )
        totals = list(map(sum, zip(*by_family.values())))
        low, high = min(totals), max(totals)
        if unstable_families:
            risk_range = (low, high, tiers[low], tiers[high], tiers[low] != tiers[high])
            expected.append((customer_id, months, unstable_families, *risk_range))
    assert_same_rows(clustering.label_stability_across_seeds(spark, data_dir), expected)


def assert_converged_near_optimum(result):
    features = list(feature_clusters.FEATURES)
    customers = result.toPandas()
    clusters = customers.groupby("cluster_no")
    assert customers["cluster_no"].between(0, 29).all()
    assert (customers.groupby(features)["cluster_no"].nunique() == 1).all()
    np.testing.assert_allclose(
        customers["churn_rate"], clusters["churn"].transform("mean")
    )
    assert (
        (customers["risk_label"] == "Risk") == (customers["churn_rate"] >= 0.5)
    ).all()

    scale = customers[features].std()
    points = (customers[features] / scale).to_numpy()
    error = (
        (points - (clusters[features].transform("mean") / scale).to_numpy()) ** 2
    ).sum()
    squared_distances = (
        (points[:, None] - (clusters[features].mean() / scale).to_numpy()) ** 2
    ).sum(axis=2)
    assert squared_distances.min(axis=1).sum() >= 0.98 * error
    assert error <= 1.5 * brute_force.multistart_kmeans_error(points, 30)


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir", "larger_dir"])
def test_multi_feature_clusters_converge_near_optimum(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    result = clustering.cluster_multi_feature(spark, data_dir)
    non_null_df = read_table(spark, data_dir, "subscribers").dropna(
        subset=feature_clusters.FEATURES
    )
    assert_same_rows(
        result.select(result.columns[:5]), non_null_df.select(result.columns[:5])
    )
    assert_converged_near_optimum(result)


@pytest.mark.parametrize(("different", "popular"), [(33, 0), (500, 20)])
def test_clustering_handles_low_cardinality_and_skewed_features(
    spark, different, popular
):
    rng = random.Random(4)
    rows = [
        make_subscriber(
            months_subscribed=rng.randrange(70),
            monthly_cost=rng.uniform(20, 120),
            amount_services=rng.randrange(9),
        )
        for _ in range(different)
    ]
    customers = frame(spark, "subscribers", rows + rows[:popular] * 200)
    assert_converged_near_optimum(feature_clusters.label_by_features(customers))


def test_repeated_point_reduction_preserves_cluster_quality(
    spark, larger_dir, monkeypatch
):
    monkeypatch.setattr(feature_clusters, "_BLOCK_POINTS", 40)
    assert_converged_near_optimum(clustering.cluster_multi_feature(spark, larger_dir))


def test_multi_feature_clusters_do_not_depend_on_partitioning(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr(feature_clusters, "_BLOCK_POINTS", 20)
    customers = read_table(spark, sample_dir, "subscribers")
    single_partition, multi_partition = (
        feature_clusters.label_by_features(customers.repartition(n)) for n in (1, 7)
    )
    assert_same_rows(single_partition, multi_partition)


@pytest.mark.parametrize(
    "tenures", [[], [None], [5, 5], [5, 5, 60], [*range(29), 10**6]]
)
def test_clustering_handles_few_points_and_constant_features(spark, tenures):
    customers = frame(
        spark, "subscribers", [make_subscriber(months_subscribed=m) for m in tenures]
    )
    labelled = feature_clusters.label_by_features(customers).collect()
    non_null_tenures = [months for months in tenures if months is not None]
    assert len(labelled) == len(non_null_tenures)
    assert len({row.cluster_no for row in labelled}) == len(set(non_null_tenures))


@pytest.mark.parametrize("unit", [1e200, 1e-200])
def test_clustering_handles_extreme_feature_magnitudes(spark, unit):
    customers = frame(
        spark, "subscribers", [make_subscriber(monthly_cost=i * unit) for i in range(3)]
    )
    labelled = feature_clusters.label_by_features(customers).collect()
    assert len({row.cluster_no for row in labelled}) == 3
