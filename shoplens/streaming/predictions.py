"""Streaming rating prediction: score new reviews with the stored model as they arrive.

Each micro-batch is scored with the batch scoring path (distinct texts
prepared once, joined back to their rows) and written to the sink folder of
its batch id with overwrite, so a batch replayed after a restart replaces its
own output instead of adding to it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shoplens.plans.models import load_model, predict_ratings
from shoplens.sources.tables import SCHEMAS


def run_prediction_stream(spark: SparkSession, source: str, sink: str, checkpoint: str, model_dir: str,
                          stopword_lists: DataFrame, max_files: int = 1) -> None:
    """Drain every review file now in ``source`` through the stored model, then stop."""
    model, vocab = load_model(spark, model_dir)
    stream = (spark.readStream.schema(SCHEMAS["reviews"])
              .option("maxFilesPerTrigger", max_files)
              .option("recursiveFileLookup", "true")
              .parquet(source))

    def score_batch(batch: DataFrame, batch_id: int) -> None:
        out = predict_ratings(batch, stopword_lists, model, vocab)
        out.write.mode("overwrite").parquet(os.path.join(sink, f"batch={batch_id}"))

    query = (stream.writeStream.foreachBatch(score_batch)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def stored_predictions(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.parquet(sink).drop("batch")
