"""A distributed isolation forest.

Spark samples each tree's rows from the whole table and trains the trees in parallel. The trained
forest has a bounded size and is serialized to the executors, which score their rows in Arrow
batches without a shuffle. All randomness comes from hashes of the seed and the row key, so trees
and scores are deterministic regardless of partitioning or task retries.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any, Literal

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from drivegauge.functions.draws import salt, uniform
from drivegauge.operators import imputation, trees
from drivegauge.operators.features import DETECTOR_FEATURES
from drivegauge.operators.histogram import exact_percentile
from drivegauge.schema import ROW_ID, require_columns
from drivegauge.sources import models
from drivegauge.sources.scratch import materialize, temporary

# Pickle the ``trees`` module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(trees)

# Maximum sampled rows across all trees. Bounds the model, which every executor holds in memory.
MAX_SAMPLED_ROWS = 1 << 20

# The score of a row whose mean path length equals the expected path length.
TYPICAL_SCORE = 0.5

_NODE_SCHEMA = (
    "tree_id int, node_id int, feature string, split_value double, sample_rows int"
)


class TooFewRowsError(ValueError):
    """Raised when the training data has fewer than two rows."""


@dataclass(frozen=True)
class Forest:
    """Trained trees, stored as one row per node, and the training median of each feature."""

    nodes: pa.Table
    medians: Mapping[str, float]

    @classmethod
    def without_trees(cls) -> "Forest":
        """Return an empty fallback for when training is impossible. All rows get ``TYPICAL_SCORE``."""
        return cls(to_arrow_schema(StructType.fromDDL(_NODE_SCHEMA)).empty_table(), {})

    def most_features_in_a_tree(self) -> int:
        """Return the maximum number of distinct features that any tree splits on."""
        feature_counts = self.nodes.group_by("tree_id").aggregate(
            [("feature", "count_distinct")]
        )
        return max(feature_counts["feature_count_distinct"].to_pylist(), default=0)

    def score(
        self, df: DataFrame, fill_values: Mapping[str, float] | None = None
    ) -> DataFrame:
        """Add ``anomaly_score`` in (0, 1] to a batch or stream. Higher is more anomalous.

        For scoring only, nulls are imputed from ``fill_values``, falling back to training medians.
        """
        require_columns(df, self.medians, "the forest was trained on these features")
        if not self.medians:
            # No feature had a value, so every tree is a single leaf with the expected path length.
            return df.withColumn("anomaly_score", F.lit(TYPICAL_SCORE))
        tree_arrays = self._padded_layout()
        expected_path_length = trees.expected_path(self._sample_rows())

        @F.arrow_udf("double")
        def isolation_score(*features: pa.Array) -> pa.Array:
            points = np.stack([feature.to_numpy() for feature in features])
            return pa.array(
                np.exp2(
                    -trees.compute_mean_path_length(points, *tree_arrays)
                    / expected_path_length
                )
            )

        imputed_cols = imputation.filled({**self.medians, **(fill_values or {})})
        return df.withColumn(
            "anomaly_score", isolation_score(*map(imputed_cols.get, self.medians))
        )

    def _sample_rows(self) -> int:
        return int(self.nodes["sample_rows"].to_numpy().max())

    def _padded_layout(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Build the arrays for ``trees.compute_mean_path_length``, padded to the maximum depth.

        Below a shallower leaf, traversal always follows the left child.
        """
        nodes = self.nodes.to_pandas()
        max_depth = trees.compute_max_depth(self._sample_rows())
        tree_count = nodes["tree_id"].max() + 1
        features = np.zeros((tree_count, 1 << max_depth), np.int16)
        splits = np.full((tree_count, 1 << max_depth), np.inf)
        path_lengths = np.zeros((tree_count, 2 << max_depth))

        split_nodes = nodes[nodes["feature"].notna()]
        leaves = nodes[nodes["feature"].isna()]
        feature_indices = {name: i for i, name in enumerate(self.medians)}
        features[split_nodes["tree_id"], split_nodes["node_id"]] = split_nodes[
            "feature"
        ].map(feature_indices)
        splits[split_nodes["tree_id"], split_nodes["node_id"]] = split_nodes[
            "split_value"
        ]
        leaf_ids = leaves["node_id"].to_numpy()
        leaf_depth = np.frexp(leaf_ids)[1] - 1
        path_adjustment = leaves["sample_rows"].map(trees.expected_path)
        path_lengths[leaves["tree_id"], leaf_ids << (max_depth - leaf_depth)] = (
            leaf_depth + path_adjustment
        )
        return features, splits, path_lengths


@dataclass(frozen=True)
class ForestModel:
    """A trained forest with its anomaly score threshold and training options."""

    forest: Forest
    cutoff: float
    options: Mapping[str, Any] = field(default_factory=dict)

    def transform(self, df: DataFrame, own_medians: bool = True) -> DataFrame:
        """Add ``anomaly_score`` and ``if_anomaly``.

        If ``own_medians`` is true, nulls are imputed with the medians of ``df``, which costs two
        extra scans. Otherwise the training medians are used, and each row is scored independently.
        """
        fill_values = (
            imputation.medians(df, list(self.forest.medians)) if own_medians else None
        )
        return self.flag(self.forest.score(df, fill_values))

    def flag(self, scored_df: DataFrame) -> DataFrame:
        """Add ``if_anomaly`` to rows that are already scored."""
        return scored_df.withColumn("if_anomaly", F.col("anomaly_score") > self.cutoff)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model, overwriting any existing model at ``path``."""
        medians = self.forest.medians
        settings = {
            "features": list(medians),
            "medians": dict(medians),
            "cutoff": self.cutoff,
        }
        settings["options"] = dict(self.options)
        models.save(spark.createDataFrame(self.forest.nodes), settings, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ForestModel":
        """Load a saved model. Raises ``NotFittedError`` if none exists."""
        nodes_df, settings = models.load(spark, path)
        medians = {name: settings["medians"][name] for name in settings["features"]}
        return cls(
            Forest(nodes_df.toArrow(), medians),
            settings["cutoff"],
            settings.get("options", {}),
        )


@dataclass(frozen=True)
class IsolationForest:
    """Isolation forest estimator. Fitting scans the input several times, so materialize it first.

    Attributes:
        features: Columns to split on, unscaled. Missing columns and those with no value are skipped.
        contamination: Fraction of training rows to flag, or ``auto`` to flag scores above 0.5.
        seed: Random seed for all sampling and splits.
        tree_count: Number of trees.
        sample_size: Number of training rows per tree.
        row_key: Unique key column, hashed for deterministic sampling.
        feature_share: Fraction of features sampled for each tree, with a minimum of one feature.
        bootstrap: Whether a tree's sample is drawn with replacement.
    """

    features: Sequence[str] = DETECTOR_FEATURES
    contamination: float | Literal["auto"] = 0.1
    seed: int = 42
    tree_count: int = 100
    sample_size: int = 256
    row_key: str = ROW_ID
    feature_share: float = 1.0
    bootstrap: bool = False

    def __post_init__(self) -> None:
        fraction = self.contamination
        if fraction != "auto" and (
            isinstance(fraction, str) or not 0 < fraction <= 0.5
        ):
            raise ValueError(
                f"contamination must be 'auto' or lie in (0, 0.5], not {fraction!r}"
            )
        if not 0 < self.feature_share <= 1:
            raise ValueError(
                f"feature_share must lie in (0, 1], not {self.feature_share}"
            )
        if (
            self.sample_size < 2
            or not 0 < self.tree_count * self.sample_size <= MAX_SAMPLED_ROWS
        ):
            raise ValueError(
                f"Trees need 2 rows each and may have {MAX_SAMPLED_ROWS} together"
            )

    def fit(self, df: DataFrame, trained_forest: Forest | None = None) -> ForestModel:
        """Train a forest, or reuse ``trained_forest``, and calibrate its threshold."""
        forest = trained_forest or self.grow(df)
        with temporary(forest.score(df).select("anomaly_score"), "scores") as scores_df:
            return self.calibrate(forest, scores_df)

    def fit_transform(
        self, df: DataFrame, keep: Sequence[str] | None = None
    ) -> DataFrame:
        """Fit on ``df`` and return it, or only its ``keep`` columns, with the score and flag."""
        forest = self.grow(df)
        drop_cols = (
            [] if keep is None else [name for name in df.columns if name not in keep]
        )
        scored_df = materialize(forest.score(df).drop(*drop_cols), "scored")
        return self.calibrate(forest, scored_df).flag(scored_df)

    def grow(self, df: DataFrame, medians: Mapping[str, float] | None = None) -> Forest:
        """Train the trees on median-imputed features. Precomputed ``medians`` save two scans."""
        require_columns(
            df, [self.row_key], "the forest ties its draws to a unique column"
        )
        row_count = df.count()
        if row_count < 2:
            raise TooFewRowsError(
                f"An isolation forest needs at least 2 training rows, not {row_count}"
            )
        medians = medians or imputation.medians(df, self.features)
        features_df = df.withColumns(imputation.filled(medians)).select(
            self.row_key, *medians
        )
        num_partitions = min(
            self.tree_count, df.sparkSession.sparkContext.defaultParallelism
        )
        nodes_df = (
            self._candidates(features_df, row_count)
            .repartitionById(num_partitions, "tree_id")
            .groupBy("tree_id")
            .applyInArrow(self._tree_grower(list(medians), row_count), _NODE_SCHEMA)
        )
        return Forest(nodes_df.toArrow(), medians)

    def calibrate(self, forest: Forest, scored_df: DataFrame) -> ForestModel:
        """Set the threshold at the exact percentile of the materialized training scores."""
        if self.contamination == "auto" or not forest.medians:
            return ForestModel(forest, TYPICAL_SCORE, asdict(self))
        cutoff = exact_percentile(scored_df, ["anomaly_score"], 1 - self.contamination)
        return ForestModel(forest, cutoff["anomaly_score"], asdict(self))

    def _candidates(self, features_df: DataFrame, row_count: int) -> DataFrame:
        """Oversample candidate rows for each tree, with ``_draw`` as a random sort key.

        Each row is Bernoulli-sampled for each tree with the same small probability. The index of
        its first tree is therefore geometrically distributed, and exceeds the last tree for nearly
        all rows of a large table. Only the other rows are sampled for the remaining trees.
        """
        # Oversample by ten standard deviations so that every tree gets enough rows.
        probability = (
            self.sample_size + 10 * math.sqrt(self.sample_size) + 100
        ) / row_count
        row_hash = F.xxhash64(self.row_key)
        first_tree_id = F.col("_first")
        tree_id = F.col("tree_id")
        skipped_trees = F.lit(0)
        if probability < 1:
            skipped_trees = F.floor(
                F.log1p(-uniform(row_hash, self.seed, "first tree"))
                / math.log1p(-probability)
            )
        remaining_trees = F.sequence(
            first_tree_id.cast("int"), F.lit(self.tree_count - 1)
        )
        row_tree_hash = F.xxhash64(row_hash, tree_id)
        return (
            features_df.withColumn("_first", skipped_trees)
            .where(first_tree_id < self.tree_count)
            .withColumn("tree_id", F.explode(remaining_trees))
            .where(
                (tree_id == first_tree_id)
                | (uniform(row_tree_hash, self.seed, "later trees") < probability)
            )
            .withColumn("_draw", uniform(row_tree_hash, self.seed, "tree sample"))
        )

    def _tree_grower(
        self, features: list[str], row_count: int
    ) -> Callable[[pa.Table], pa.Table]:
        # The closure must not capture ``self``, as executors may be unable to import its class.
        row_key, bootstrap = self.row_key, self.bootstrap
        sample_size = min(self.sample_size, row_count)
        base_seed = abs(salt(self.seed, "tree splits"))
        feature_count = max(math.floor(self.feature_share * len(features)), 1)

        def grow_tree(candidates: pa.Table) -> pa.Table:
            tree_id = candidates["tree_id"][0].as_py()
            rng = np.random.default_rng([base_seed, tree_id])
            sample = candidates.sort_by(
                [("_draw", "ascending"), (row_key, "ascending")]
            )[:sample_size]
            if bootstrap:
                # Full-table indices only set the repetition pattern, so any sampled rows can be used.
                sample = sample.take(
                    np.unique(
                        rng.integers(row_count, size=sample_size), return_inverse=True
                    )[1]
                )
            tree_features = [
                features[i]
                for i in sorted(rng.permutation(len(features))[:feature_count])
            ]
            feature_matrix = (
                np.array([sample[name] for name in tree_features])
                .reshape(-1, len(sample))
                .T
            )
            node_ids, feature_indices, split_values, sample_counts = zip(
                *trees.grow(feature_matrix, rng)
            )
            feature_names = [
                None if i is None else tree_features[i] for i in feature_indices
            ]
            return pa.table(
                {
                    "tree_id": pa.array([tree_id] * len(node_ids), pa.int32()),
                    "node_id": pa.array(node_ids, pa.int32()),
                    "feature": pa.array(feature_names, pa.string()),
                    "split_value": pa.array(split_values, pa.float64()),
                    "sample_rows": pa.array(sample_counts, pa.int32()),
                }
            )

        return grow_tree
