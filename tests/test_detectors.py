import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from drivegauge.operators import detectors, trees
from drivegauge.operators.cleaning import clean
from drivegauge.operators.detectors import Detectors, FittedDetectors, detect_anomalies
from drivegauge.operators.features import DETECTOR_FEATURES
from drivegauge.operators.forest import ForestModel, IsolationForest
from drivegauge.operators.timeseries import build_features
from drivegauge.operators.zscore import ZScoreDetector
from drivegauge.plans.scoring import measure_drift, score_batch, train
from drivegauge.plans.tuning import run_forest_tuning
from drivegauge.queries import causes, detection, inputs
from drivegauge.schema import METRICS
from drivegauge.sources.models import NotFittedError
from tests.support import (
    assert_same_rows,
    at,
    to_pandas,
    records,
    make_typed_df,
    values,
)


def average_path_length(n_samples: int) -> float:
    return (
        n_samples - 1
        if n_samples < 3
        else 2 * (math.log(n_samples - 1) + 0.5772156649 - 1 + 1 / n_samples)
    )


def compute_expected_scores(nodes: pd.DataFrame, points: pd.DataFrame) -> pd.Series:
    """Compute reference anomaly scores by traversing every tree for each point."""
    node_lookup = {(n.tree_id, n.node_id): n for n in nodes.itertuples()}
    tree_ids = nodes["tree_id"].unique()

    def path_length(point: dict, tree_id: int) -> float:
        node, depth = node_lookup[tree_id, 1], 0
        while node.feature is not None:
            child_id = 2 * node.node_id + (point[node.feature] > node.split_value)
            node = node_lookup[tree_id, child_id]
            depth = depth + 1
        return depth + average_path_length(node.sample_rows)

    mean_lengths = [
        np.mean([path_length(row, tree_id) for tree_id in tree_ids])
        for row in points.to_dict("records")
    ]
    return 2 ** (
        -pd.Series(mean_lengths, points.index)
        / average_path_length(nodes["sample_rows"].max())
    )


def make_points_df(spark, **columns):
    points_pdf = pd.DataFrame(columns, dtype=float).rename_axis("row_id").reset_index()
    return spark.createDataFrame(pa.Table.from_pandas(points_pdf))


@pytest.fixture(scope="module")
def nodes(spark, awkward_dir):
    return to_pandas(detection.forest_fit(spark, awkward_dir))


@pytest.fixture(scope="module")
def detected(spark, awkward_dir):
    return to_pandas(detection.detect_anomalies(spark, awkward_dir), "row_id")


def test_trees_are_well_formed(nodes):
    assert sorted(nodes["tree_id"].unique()) == list(range(100))
    assert set(nodes["feature"].dropna()) == set(DETECTOR_FEATURES)
    for _, tree in nodes.groupby("tree_id"):
        node_sizes = dict(zip(tree["node_id"], tree["sample_rows"]))
        split_nodes = set(tree["node_id"][tree["feature"].notna()])
        assert node_sizes[1] == 256
        assert min(node_sizes.values()) >= 1
        assert max(split_nodes) < 256
        assert set(node_sizes) == {1} | {
            2 * node + side for node in split_nodes for side in (0, 1)
        }
        assert all(
            node_sizes[node] == node_sizes[2 * node] + node_sizes[2 * node + 1]
            for node in split_nodes
        )


def test_scores_match_reference_traversal_of_saved_trees(
    spark, awkward_dir, nodes, detected
):
    imputed = to_pandas(detection.median_impute(spark, awkward_dir), "row_id")
    np.testing.assert_allclose(
        detected["anomaly_score"], compute_expected_scores(nodes, imputed), rtol=1e-12
    )


def test_scores_are_close_to_independent_reference_forest(spark, awkward_dir, detected):
    rng = np.random.default_rng(9)
    imputed = to_pandas(
        detection.median_impute(spark, awkward_dir), "row_id"
    ).to_numpy()

    def compute_path_lengths(
        sample: np.ndarray, points: np.ndarray, depth: int = 0
    ) -> np.ndarray:
        varying_features = np.flatnonzero(np.ptp(sample, axis=0))
        if depth == 8 or len(varying_features) == 0:
            return np.full(len(points), depth + average_path_length(len(sample)))
        feature = rng.choice(varying_features)
        split_value = rng.uniform(sample[:, feature].min(), sample[:, feature].max())
        lengths = np.empty(len(points))
        for compare in (np.less_equal, np.greater):
            mask = compare(points[:, feature], split_value)
            lengths[mask] = compute_path_lengths(
                sample[compare(sample[:, feature], split_value)],
                points[mask],
                depth + 1,
            )
        return lengths

    path_lengths = [
        compute_path_lengths(rng.choice(imputed, 256, replace=False), imputed)
        for _ in range(100)
    ]
    expected_scores = 2 ** (-np.mean(path_lengths, axis=0) / average_path_length(256))
    assert np.abs(expected_scores - detected["anomaly_score"]).mean() < 0.02


def test_anomaly_flags_are_consistent_with_scores(spark, awkward_dir, detected):
    scores = detected["anomaly_score"]
    assert detected["if_anomaly"].equals(scores > scores.quantile(0.9))
    assert detected["detected_anomaly"].equals(
        detected["if_anomaly"] | detected["mz_anomaly"]
    )
    for detector_query in (detection.forest_scores, detection.zscore_detect):
        expected = to_pandas(detector_query(spark, awkward_dir), "row_id")
        pd.testing.assert_frame_equal(detected[expected.columns], expected, rtol=1e-12)


def test_summary_reports_match_row_level_detections(spark, awkward_dir, detected):
    total = len(detected)
    flagged_counts = (
        detected[["if_anomaly", "mz_anomaly", "detected_anomaly"]].sum().tolist()
    )
    detector_names = ["isolation_forest", "multivariate_zscore", "combined (union)"]
    assert detection.detection_summary(spark, awkward_dir).collect() == [
        (name, total, count, round(100 * count / total, 2))
        for name, count in zip(detector_names, flagged_counts)
    ]
    counts = [
        causes.rule_anomaly_rate(spark, awkward_dir).first().anomaly_rows,
        *flagged_counts,
    ]
    assert detection.detector_comparison(spark, awkward_dir).collect() == [
        (True, *counts),
        (False, *(total - count for count in counts)),
    ]
    expected_stats = (
        detected[["anomaly_score", "mz_max_zscore"]].agg(["mean", "max"]).round(3)
    )
    assert list(detection.score_stats(spark, awkward_dir).first()) == list(
        expected_stats.unstack()
    )


def test_forest_depends_on_seed_but_not_partitioning(spark):
    rng = np.random.default_rng(0)
    df = make_points_df(spark, x=rng.normal(size=40_000), y=rng.normal(size=40_000))

    def build_nodes(train_df, seed):
        forest = IsolationForest(["x", "y"], seed=seed).grow(train_df)
        return forest.nodes.sort_by(
            [("tree_id", "ascending"), ("node_id", "ascending")]
        )

    assert build_nodes(df, 1) == build_nodes(
        df.repartition(7, "y").sortWithinPartitions("x"), 1
    )
    assert build_nodes(df, 1) != build_nodes(df, 2)


def test_trees_sample_independently_from_large_table(spark):
    df = spark.range(1_000_000).toDF("row_id")
    candidates = to_pandas(IsolationForest()._candidates(df, 1_000_000))
    sampled = candidates.sort_values("_draw").groupby("tree_id").head(256)
    assert len(sampled) == 25_600 and len(candidates) < 55_000
    expected_distinct = 1e6 * (1 - (1 - 256 / 1e6) ** 100)
    assert sampled["row_id"].nunique() == pytest.approx(expected_distinct, rel=0.005)


def test_bootstrap_samples_with_replacement(spark):
    forest = IsolationForest(["x"], tree_count=200, bootstrap=True).grow(
        make_points_df(spark, x=[1, 2])
    )
    # About half the trees sample the same row twice and have a single leaf; the rest have 3 nodes.
    assert forest.nodes.num_rows == pytest.approx(400, abs=50)


def test_tuning_saves_and_compares_each_setting(spark, awkward_dir, detected, tmp_path):
    source = inputs.path(awkward_dir, "telemetry_typed")
    comparison = to_pandas(run_forest_tuning(spark, source, tmp_path), "setting")
    rule_flags = to_pandas(causes.rule_anomalies(spark, awkward_dir), "row_id")[
        "is_anomaly"
    ]
    scores = detected["anomaly_score"]
    for name, cutoff in {
        "default": scores.quantile(0.9),
        "auto_contamination": 0.5,
    }.items():
        forest_flags = scores > cutoff
        expected = [
            2400,
            rule_flags.sum(),
            cutoff,
            forest_flags.sum(),
            (forest_flags & rule_flags).sum(),
            13,
        ]
        assert comparison.loc[name].tolist() == pytest.approx(
            [*expected, scores.mean()]
        )
    assert comparison.loc["half_features", "tree_features"] == 6
    assert comparison["mean_score"].tolist() == pytest.approx(
        [scores.mean()] * 4, abs=0.03
    )
    model = ForestModel.load(spark, tmp_path / "models/bootstrap")
    assert (model.options["bootstrap"], model.cutoff) == (
        True,
        comparison.loc["bootstrap", "cutoff"],
    )
    with pytest.raises(ValueError, match="plain name"):
        run_forest_tuning(spark, source, tmp_path, {"../up": {}})


def test_drift_covers_all_features_and_detects_burstiness_shift(spark, tmp_path):
    def make_readings_df(order_fn):
        noise = np.random.default_rng(0).uniform(10, 90, (600, len(METRICS)))
        rows = order_fn([dict(zip(METRICS, row)) for row in noise.tolist()])
        return make_typed_df(
            spark, [row | {"event_ts": at(n)} for n, row in enumerate(rows)]
        )

    # Reordering the same readings changes only the burstiness feature.
    baseline_df = make_readings_df(
        lambda rows: sorted(rows, key=lambda row: row["read_iops"] + row["write_iops"])
    )
    ZScoreDetector().fit(build_features(baseline_df)).save(spark, tmp_path)
    drift = to_pandas(measure_drift(make_readings_df(list), tmp_path), "feature")[
        "mean_zscore"
    ]
    assert drift["burstiness"] > 3
    assert drift.drop("burstiness").tolist() == pytest.approx([0] * 12, abs=1e-9)


def test_holdout_outliers_rank_highest_and_inlier_flag_rate_matches_contamination(
    spark,
):
    rng = np.random.default_rng(1)
    model = IsolationForest(["x", "y"], contamination=0.05).fit(
        make_points_df(
            spark, x=np.sort(rng.normal(size=60_000)), y=rng.normal(size=60_000)
        )
    )
    x, y = rng.normal(size=(2, 4000))
    x[:20], y[:20] = rng.choice([-6, 6], (2, 20))
    scored = to_pandas(model.transform(make_points_df(spark, x=x, y=y)), "row_id")
    assert set(scored["anomaly_score"].nlargest(25).index) >= set(range(20))
    assert scored["if_anomaly"][20:].mean() == pytest.approx(0.05, abs=0.015)


@pytest.mark.parametrize(
    "column", [[], [1], [1, 2], [5] * 9, [None] * 9, [None, 3, None]]
)
def test_degenerate_inputs_score_one_half(spark, column):
    scored_df = detect_anomalies(
        make_points_df(spark, x=column), Detectors.of(["x", "absent"])
    )
    assert values(scored_df, "anomaly_score") == pytest.approx([0.5] * len(column))
    assert not any(values(scored_df, "detected_anomaly"))


def test_trees_split_adjacent_and_extreme_doubles():
    for pair in ([1.0, math.nextafter(1, 2)], [-1.7e308, 1.7e308]):
        for seed in range(20):
            tree_nodes = list(
                trees.grow(np.array(pair)[:, None], np.random.default_rng(seed))
            )
            assert sorted(row_count for *_, row_count in tree_nodes) == [1, 1, 2]


def test_zscores_skip_nulls_and_constant_features(spark):
    train_df = make_points_df(
        spark, x=[1, 2, 3, None], stuck=[0.1] * 4, lone=[None, None, 9, None]
    )
    model = ZScoreDetector(["x", "stuck", "lone", "absent"], threshold=1).fit(
        train_df.repartition(3)
    )
    stddevs = {name: baseline.std for name, baseline in model.baselines.items()}
    assert stddevs == {"x": 1, "stuck": None, "lone": None}
    scored_df = model.transform(
        make_points_df(spark, x=[3, -0.5, None], stuck=[50] * 3)
    )
    assert values(scored_df, "mz_max_zscore") == [1, 2.5, None]
    assert values(scored_df, "mz_anomaly") == [False, True, False]


def test_model_save_load_round_trip_preserves_scores(spark, tmp_path):
    df = make_points_df(spark, x=np.arange(300) ** 2, y=[None, 1, 7] * 100)
    fitted = Detectors.of(["y", "x"], contamination=0.2, z_threshold=1.5).fit(df)
    fitted.save(spark, tmp_path)
    reloaded = FittedDetectors.load(spark, tmp_path)
    assert records(reloaded.transform(df), "row_id") == records(
        fitted.transform(df), "row_id"
    )


def test_new_batch_uses_batch_medians_and_training_baselines(
    spark, awkward_dir, nodes, detected
):
    actual = to_pandas(detection.score_new_batch(spark, awkward_dir), "row_id")
    batch = build_features(clean(inputs.read_raw_feed(spark, awkward_dir)))
    batch = to_pandas(batch, "row_id")[list(DETECTOR_FEATURES)]
    baselines = to_pandas(detection.zscore_fit(spark, awkward_dir), "feature")

    np.testing.assert_allclose(
        actual["anomaly_score"],
        compute_expected_scores(nodes, batch.fillna(batch.median())),
    )
    zscores = (batch - baselines["mean"]) / baselines["std"]
    np.testing.assert_allclose(actual["mz_max_zscore"], zscores.abs().max(axis=1))
    cutoff = detected["anomaly_score"].quantile(0.9)
    assert actual["if_anomaly"].equals(actual["anomaly_score"] > cutoff)


def test_detection_preserves_input_columns(spark):
    input_df = make_points_df(spark, x=[1, None, 3, 40]).withColumn(
        "lab.note", F.lit("kept")
    )
    scored_df = detect_anomalies(input_df, Detectors.of(["x"]))
    assert_same_rows(scored_df.drop(*detectors.DETECTOR_COLUMNS), input_df)


def test_invalid_usage_raises_errors(spark, tmp_path):
    df = make_points_df(spark, x=[1])
    with pytest.raises(ValueError, match="at least 2"):
        IsolationForest(["x"]).fit(df)
    with pytest.raises(ValueError, match="at least 2"):
        train(make_typed_df(spark, [{}]), tmp_path)
    with pytest.raises(ValueError, match="contamination"):
        IsolationForest(contamination=0.9)
    with pytest.raises(ValueError, match="together"):
        IsolationForest(tree_count=10**6)
    with pytest.raises(NotFittedError):
        score_batch(df, tmp_path)
    with pytest.raises(ValueError, match="detect_anomalies"):
        detectors.detection_summary(df)
