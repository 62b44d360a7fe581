"""Streaming fraud scoring: claims enriched with their policyholder, scored on arrival."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulsegrid.operators import features as Fe
from pulsegrid.operators.model import FraudModel
from pulsegrid.streaming.common import JobPaths, run_to_end, with_trigger


def start_scoring_job(claims_stream: DataFrame, policyholders: DataFrame, model: FraudModel, paths: JobPaths,
                      trigger_seconds: int | None = None):
    """Stream-static left join, the saved encoding, and the saved model; the file sink
    appends each batch exactly once."""
    joined = Fe.claims_left_join(claims_stream, policyholders)
    encoded = Fe.encode(joined, model.levels, model.features)
    scores = model.score(encoded).select("claim_id", "fraud_probability", "predicted_label")
    writer = (scores.writeStream.format("parquet").option("path", paths.out)
              .option("checkpointLocation", paths.checkpoint))
    return with_trigger(writer, trigger_seconds).start()


def run_scoring_job(claims_stream: DataFrame, policyholders: DataFrame, model: FraudModel,
                    paths: JobPaths) -> DataFrame:
    """Drain the claim stream through scoring; return the score table."""
    run_to_end(lambda: start_scoring_job(claims_stream, policyholders, model, paths))
    return read_scores(claims_stream.sparkSession, paths.out)


def read_scores(spark: SparkSession, path: str) -> DataFrame:
    """The score table."""
    return spark.read.parquet(path)
