"""A log fed by ``foreachBatch`` with each batch's own figures, which are merged when read."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH = "_batch"


@dataclass(frozen=True)
class BatchLog:
    """What ``figures`` makes of every micro-batch, under ``path``.

    A batch is worked on by itself, so a stream keeps no state but its place in the
    source; whoever reads the log merges the figures of its batches.
    """

    path: str
    figures: Callable[[DataFrame], DataFrame]

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Dynamic partition overwrite: a replayed batch replaces its own partition only.
        (self.figures(batch).withColumn(BATCH, F.lit(int(batch_id)).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(BATCH).parquet(self.path))

    def read(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        """The figures of all batches of samples with ``schema``; none while nothing has arrived."""
        logged = self.figures(spark.createDataFrame([], schema)).schema
        try:
            return spark.read.schema(T.StructType([*logged, T.StructField(BATCH, T.LongType())])).parquet(self.path).drop(BATCH)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return spark.createDataFrame([], logged)


def sample_stream(spark: SparkSession, source_dir: str, schema, file_glob: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Read sample files arriving in ``source_dir`` as a stream with the declared schema."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query to drain its source, re-raising its failure."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc


def start_log(stream: DataFrame, log: BatchLog, checkpoint: str, available_now: bool = True):
    writer = (stream.writeStream.outputMode("append")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(log.write_batch))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
