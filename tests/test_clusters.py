from __future__ import annotations

import numpy as np
import pytest

from hailscope.jobs.forecasts import cluster_zones
from hailscope.plans.forecasting.queries import zone_profile_clusters
from hailscope.plans.study import Study
from hailscope.sources.table import load
from tests.comparing import collect_sorted_tuples
from tests.made_up import create_df, trip


@pytest.mark.parametrize("tables", ["sample_tables", "odd_tables"])
def test_zones_are_assigned_to_nearest_weighted_centroid(
    spark, request, tmp_path, tables
):
    data_dir = request.getfixturevalue(tables)
    assignments = zone_profile_clusters(
        spark, data_dir, output_dir=str(tmp_path)
    ).toPandas()
    assignments = assignments.set_index("locationid").sort_index()
    hourly_series = Study(spark, data_dir).hourly_series.toArrow().to_pandas()
    hour_bucket = (hourly_series["hour_start"].dt.dayofweek >= 5) * 24 + hourly_series[
        "hour_start"
    ].dt.hour
    counts = hourly_series.groupby(["locationid", hour_bucket])["trips"].sum().unstack()
    counts = counts[counts.sum(axis=1) > 0]

    assert assignments["trips"].to_dict() == counts.sum(axis=1).to_dict()
    assert list(assignments["cluster_id"].unique()) == [0, 1, 2, 3]
    cluster_counts = counts.groupby(assignments["cluster_id"]).sum().to_numpy()
    centroids = cluster_counts / cluster_counts.sum(axis=1, keepdims=True)
    profiles = counts.div(assignments["trips"], axis=0).to_numpy()
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_distances = distances[
        np.arange(len(assignments)), assignments["cluster_id"]
    ]
    np.testing.assert_allclose(assignments["distance"], assigned_distances, atol=1e-9)
    np.testing.assert_allclose(assigned_distances, distances.min(axis=1), atol=1e-6)
    saved_centroids = [
        row[-1]
        for row in collect_sorted_tuples(load(spark, str(tmp_path / "cluster_centres")))
    ]
    np.testing.assert_allclose(saved_centroids, centroids.ravel(), atol=1e-12)


def test_cluster_count_is_capped_at_distinct_profile_count(spark, zones, tmp_path):
    rows = [
        trip("2024-01-06 23:00", 1),
        trip(zone=2),
        trip(zone=3),
        trip(zone=3),
        trip(zone=999),
    ]
    assignments_df = cluster_zones(
        create_df(spark, rows), zones, Study.period, str(tmp_path)
    )
    assert collect_sorted_tuples(assignments_df) == [
        (1, 1, 0, 0.0),
        (2, 1, 1, 0.0),
        (3, 2, 1, 0.0),
    ]
