"""Streaming anomaly scoring with pretrained detectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from drivegauge.operators.coercion import coerce
from drivegauge.operators.detectors import DETECTOR_COLUMNS, FittedDetectors
from drivegauge.operators.features import DETECTOR_FEATURES, add_static_features
from drivegauge.operators.timeseries import ROLLING_FEATURES
from drivegauge.schema import ROW_ID, require_columns
from drivegauge.streaming.job import StreamJob

# Train streaming models on these features: a reading's rolling window may be incomplete on arrival.
STREAM_FEATURES = tuple(
    name for name in DETECTOR_FEATURES if name not in ROLLING_FEATURES
)


class AnomalyScoring(StreamJob):
    """Appends both detectors' results for every reading, using the models saved at ``models``.

    Missing values are imputed with the training medians, so the job is stateless, needs no shuffle
    and gives identical readings the same results in any micro-batch.
    """

    def __init__(self, spark: SparkSession, output: str, models: str):
        super().__init__(spark, output)
        self.models = models

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        detectors = FittedDetectors.load(self.spark, self.models)
        features_df = add_static_features(coerce(stream_df))
        require_columns(
            features_df,
            detectors.features,
            "train for a stream, on STREAM_FEATURES only",
        )
        scored_df = detectors.transform(features_df, own_medians=False)
        results_df = scored_df.select(ROW_ID, *DETECTOR_COLUMNS)
        return results_df.writeStream.format("parquet").option("path", self.table_path)

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.table_path)
