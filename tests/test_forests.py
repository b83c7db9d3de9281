import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from siloscope.errors import JobError, MissingInputError
from siloscope.jobs.anomalies import (
    detect_anomalies,
    score_with_saved_detector,
    train_fleet_detector,
)
from siloscope.models import isolation
from siloscope.models.detectors import (
    detect_in_unsplit_silos,
    node_table,
    sample_tree_candidates,
)
from siloscope.operators.features import FEATURES, feature_series, feature_table
from siloscope.plans import anomalies, anomalies_sql, streams, streams_sql
from siloscope.sources.tables import read_readings
from tests.awkward import silo
from tests.comparing import assert_same_rows, to_pandas, run_sql

KEY = ["silo_id", "entry_id"]


def average_path_length(n):
    return n - 1 if n <= 2 else 2 * (math.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n


def get_visited_nodes(nodes, point):
    """Yield the nodes on a point's root-to-leaf path in each tree, without vectorization."""
    for tree_id in range(isolation.N_TREES):
        node_id = 0
        while True:
            node = nodes[tree_id, node_id]
            yield node
            if node["feature"] == isolation.LEAF:
                break
            node_id = 2 * node_id + (
                1 if point[node["feature"]] <= node["threshold"] else 2
            )


def is_extreme(features, train_features):
    z_scores = (features - train_features.mean()) / train_features.std(ddof=0).where(
        lambda std: std > 1e-9
    )
    return (z_scores.abs() > 4).sum(axis=1) >= 3


def with_features(scores_df, sql, fleet):
    features_pdf = to_pandas(run_sql(sql, fleet))
    joined_pdf = to_pandas(scores_df).merge(
        features_pdf, on=[*KEY, "ts"], validate="one_to_one"
    )
    assert len(joined_pdf) == len(features_pdf)
    assert joined_pdf.raw_score.between(-1, 0, inclusive="left").all()
    assert (joined_pdf.anomaly == (joined_pdf.anomaly_score < 0)).all()
    return joined_pdf


@pytest.mark.parametrize("count", [2, 3, 40, 256])
def test_trees_and_scores_match_reference_traversal(count):
    points = np.random.default_rng(count).normal(size=(count, 4)).round(1) * [
        1,
        0,
        8,
        1,
    ]
    points[count // 2 + 1 :: 3] = points[0]
    forest = isolation.build_forest(
        points, isolation.draw_samples(len(points), 1), seed=1
    )
    nodes = {row[:2]: dict(zip(isolation.NODE.names, row)) for row in forest.tolist()}
    node_samples = {key: [] for key in nodes}
    expected = []
    for point in points:
        visited = list(get_visited_nodes(nodes, point))
        for node in visited:
            node_samples[node["tree_id"], node["node_id"]].append(tuple(point))
        leaves = [node for node in visited if node["feature"] == isolation.LEAF]
        mean_path = np.mean(
            [node["depth"] + average_path_length(node["n_samples"]) for node in leaves]
        )
        expected.append(-(2 ** (-mean_path / average_path_length(count))))
    for key, node in nodes.items():
        assert node["n_samples"] == len(node_samples[key]) > 0
        should_be_leaf = (
            node["depth"] == math.ceil(math.log2(count))
            or len(set(node_samples[key])) == 1
        )
        assert (node["feature"] == isolation.LEAF) == should_be_leaf
    assert isolation.Scorer(forest).raw_scores(points) == pytest.approx(expected)
    deserialized = isolation.from_bytes(isolation.to_bytes(forest))
    assert isolation.Scorer(deserialized).raw_scores(points) == pytest.approx(expected)


def test_fleet_trees_sample_independently_from_all_readings(spark):
    count = 400_000
    readings_df = spark.range(count).selectExpr("id % 3 AS silo_id", "id AS entry_id")
    sampled_pdf = to_pandas(sample_tree_candidates(readings_df, count))
    ids_by_tree = sampled_pdf.groupby("tree_id").entry_id
    assert len(ids_by_tree) == 200 and ids_by_tree.nunique().between(400, 624).all()
    assert (ids_by_tree.mean() / count).between(0.44, 0.56).all()
    expected_distinct = count * (1 - (1 - 512 / count) ** 200)
    assert sampled_pdf.entry_id.nunique() == pytest.approx(expected_distinct, rel=0.01)


def test_segmentation_preserves_scores_when_silo_exceeds_total_sample_size(
    spark, workspace, segment_rows
):
    readings_df = spark.range(120_000).selectExpr(
        "1L AS silo_id",
        "id AS entry_id",
        "timestamp_seconds(20 * id) AS ts",
        "round(22 + sin(id / 50), 2) AS temperature",
        "if(id = 119000, 95, round(45 + sin(id), 2)) AS humidity",
        "double(30 + id % 7) AS gas_value",
        "0 AS motion",
    )
    unsplit_df = detect_anomalies(
        readings_df, workspace.child("whole"), contamination=0.001
    )
    assert unsplit_df.where("entry_id = 119000").first().anomaly == 1
    segment_rows(15_000)
    split_df = detect_anomalies(readings_df, workspace, contamination=0.001)
    assert_same_rows(
        *(df.select(*KEY, "raw_score", "anomaly") for df in (split_df, unsplit_df))
    )


def test_splits_sample_non_constant_features_uniformly():
    points = np.random.default_rng(0).normal(size=(2000, 6)) * [1, 0, 0, 0, 1, 1]
    features = isolation.build_forest(
        points, isolation.draw_samples(len(points), 1), seed=1
    )["feature"]
    frequencies = np.bincount(features[features >= 0]) / (features >= 0).sum()
    assert frequencies == pytest.approx([1 / 3, 0, 0, 0, 1 / 3, 1 / 3], abs=0.02)


def test_fleet_forest_is_well_formed_and_deterministic(
    spark, small_fleet, segment_rows
):
    nodes_df = anomalies.isolation_forest_fit(spark, small_fleet)
    nodes = {(row.tree_id, row.node_id): row for row in nodes_df.collect()}
    assert [nodes[tree_id, 0].n_samples for tree_id in range(200)] == [256] * 200
    for node in nodes.values():
        if node.feature is None:
            assert node.threshold is node.left_id is node.right_id is None
            continue
        left = nodes[node.tree_id, node.left_id]
        right = nodes[node.tree_id, node.right_id]
        assert (
            node.feature in FEATURES
            and left.depth == right.depth == node.depth + 1 <= 8
        )
        assert left.n_samples + right.n_samples == node.n_samples
    segment_rows(40)
    assert_same_rows(anomalies.isolation_forest_fit(spark, small_fleet), nodes_df)


def test_per_silo_forests_detect_extreme_readings(spark, medium_fleet):
    scores_df = anomalies.anomaly_detection_job(spark, medium_fleet)
    pdf = with_features(scores_df, anomalies_sql.ANOMALY_FEATURES, medium_fleet)
    anomaly_flags = []
    for _, silo_pdf in pdf.groupby("silo_id"):
        cutoff = silo_pdf.raw_score.quantile(0.05)
        np.testing.assert_allclose(
            silo_pdf.anomaly_score, silo_pdf.raw_score - cutoff, atol=1e-12
        )
        if len(silo_pdf) >= 256:
            anomaly_flags += list(
                silo_pdf.anomaly[
                    is_extreme(silo_pdf[list(FEATURES)], silo_pdf[list(FEATURES)])
                ]
            )
    assert np.mean(anomaly_flags) >= 0.8
    assert (pdf.category.notna() == (pdf.anomaly == 1)).all()
    feature_groups = pdf.round(dict.fromkeys(FEATURES, 9)).groupby(
        ["silo_id", *FEATURES]
    )
    assert feature_groups.raw_score.nunique().max() == 1


def test_scores_are_invariant_to_row_order_and_segmentation(
    spark, awkward_fleet, workspace, segment_rows
):
    readings_df = read_readings(spark, awkward_fleet)
    unsplit_df = detect_anomalies(readings_df, workspace.child("whole"))
    with_features(
        unsplit_df.drop(*FEATURES), anomalies_sql.ANOMALY_FEATURES, awkward_fleet
    )
    segment_rows(100)
    assert_same_rows(
        detect_anomalies(readings_df.repartition(5, "humidity"), workspace), unsplit_df
    )
    roots_df = node_table(workspace.read("forests").select("silo_id", "forest")).where(
        "node_id = 0"
    )
    sizes_df = roots_df.join(workspace.read("scalers"), "silo_id")
    assert (
        sizes_df.where("n_samples = least(256, n_readings)").count()
        == roots_df.count()
        > 0
    )
    assert (
        workspace.read("anomaly_log").count() == unsplit_df.where("anomaly = 1").count()
    )


def test_constant_readings_produce_no_anomaly_log(rows_of, workspace):
    annotated_df = detect_anomalies(
        rows_of("readings", silo(humidity=[40.1] * 50)), workspace
    )
    assert annotated_df.agg(F.count("*"), F.sum("anomaly")).first() == (50, 0)
    assert not workspace.table("anomaly_log").exists()


def test_saved_tables_include_motion_column(rows_of, workspace):
    readings = silo(humidity=[40.0] * 59 + [90.0], motion=[None] * 59 + [1])
    detect_anomalies(rows_of("readings", readings), workspace)
    assert workspace.read("anomaly_log").select("entry_id", "motion").collect() == [
        (60, 1)
    ]
    assert workspace.read("annotated").where("motion = 0").count() == 59


def test_saved_detector_excludes_latest_day_from_training(spark, medium_fleet):
    scores_df = anomalies.saved_forest_scoring(spark, medium_fleet)
    pdf = with_features(scores_df, anomalies_sql.ANOMALY_FEATURES, medium_fleet)
    train_pdf = pdf[~pdf.is_new]
    assert 0 < len(train_pdf) < len(pdf)
    cutoff = train_pdf.raw_score.quantile(0.05)
    np.testing.assert_allclose(pdf.anomaly_score, pdf.raw_score - cutoff, atol=1e-12)
    assert (
        pdf.anomaly[is_extreme(pdf[list(FEATURES)], train_pdf[list(FEATURES)])].mean()
        >= 0.8
    )


def test_streaming_cutoff_is_quantile_of_stream_scores(spark, small_fleet):
    scores_df = streams.stream_anomaly_scoring(spark, small_fleet)
    pdf = with_features(scores_df, streams_sql.STREAM_ROLLING_FEATURES, small_fleet)
    cutoff = pdf.raw_score.quantile(0.05)
    np.testing.assert_allclose(pdf.anomaly_score, pdf.raw_score - cutoff, atol=1e-12)
    assert (
        pdf.anomaly[is_extreme(pdf[list(FEATURES)], pdf[list(FEATURES)])].mean() >= 0.8
    )


def test_loaded_detector_scores_match_trained_detector(spark, awkward_fleet, workspace):
    readings_df = read_readings(spark, awkward_fleet)
    with pytest.raises(MissingInputError, match="No detector is saved"):
        score_with_saved_detector(readings_df, workspace)
    trained_scores_df = train_fleet_detector(feature_table(readings_df), workspace)
    loaded_scores_df = score_with_saved_detector(readings_df, workspace)
    assert_same_rows(
        loaded_scores_df.select(trained_scores_df.columns), trained_scores_df
    )


def test_invalid_contamination_raises(rows_of, workspace):
    with pytest.raises(JobError, match="contamination"):
        detect_anomalies(rows_of("readings", []), workspace, contamination=0.7)


def test_scores_are_invariant_to_batch_size():
    points = np.random.default_rng(0).normal(size=(17_001, 4)).round(1) * [1, 0, 8, 1]
    forest = isolation.build_forest(
        points, isolation.draw_samples(len(points), 1), seed=1
    )
    nodes = {row[:2]: dict(zip(isolation.NODE.names, row)) for row in forest.tolist()}
    points[63], points[64], points[1023], points[1024] = (
        np.nan,
        np.inf,
        -np.inf,
        forest["threshold"][0],
    )
    scorer = isolation.Scorer(forest)
    scores = scorer.raw_scores(points)
    for row in (0, 63, 64, 1023, 1024, 16_384, 17_000):
        # NaN never compares greater than a threshold, so it follows the same path as -inf.
        point = np.where(np.isnan(points[row]), -np.inf, points[row])
        leaves = [
            node
            for node in get_visited_nodes(nodes, point)
            if node["feature"] == isolation.LEAF
        ]
        mean_path = np.mean(
            [node["depth"] + average_path_length(node["n_samples"]) for node in leaves]
        )
        assert scores[row] == pytest.approx(
            -(2 ** (-mean_path / average_path_length(256)))
        )
        assert scores[row] == scorer.raw_scores(points[[row]])[0]


def test_model_storage_is_not_allocated_per_row(rows_of):
    features = feature_series(rows_of("readings", silo(humidity=[40.0] * 5000)))
    models = detect_in_unsplit_silos(features, 0.05).toArrow()["model"]
    assert models.null_count == 4999 and models.nbytes < 8 * 5000
