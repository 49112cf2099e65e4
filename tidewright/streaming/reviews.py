"""QC review verdicts, kept current as review exports land in a folder.

Regional offices export their QC tables repeatedly; re-parsing every checklist of every
region for each compile or refresh grows with the history. This stream applies both checklist
rules (publish and baseline) to each new export file once, and appends the verdict rows to a
Parquet table that the batch reports can read instead of the raw exports. The stream is
stateless (no aggregation state to grow); its checkpoint records which files were processed,
so a restart, or a run with ``available_now`` after more files arrived, processes each file
exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidewright import schemas
from tidewright.operators.qc import rule_verdicts
from tidewright.session import run_dir

REVIEW_SCHEMA = T.StructType(
    [
        T.StructField("ogc_fid", T.LongType()),
        T.StructField("region", T.StringType()),
        T.StructField("theme", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("geometry", schemas.GEOMETRY_TYPE),
        T.StructField("bpdas", T.StringType()),
        T.StructField("qcstatus", T.StringType()),
        T.StructField("reviewer", T.StringType()),
        T.StructField("reviewed_at", T.TimestampNTZType()),
    ]
)

VERDICT_COLUMNS = ("ogc_fid", "region", "theme", "year", "reviewed_at", "publish", "baseline")


def review_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Review export files (Parquet, review layout) under ``source`` as a stream."""
    reader = spark.readStream.schema(REVIEW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def verdict_rows(reviews: DataFrame) -> DataFrame:
    """Each review with its publish and baseline verdicts (geometry and checklist dropped)."""
    return rule_verdicts(reviews).select(*VERDICT_COLUMNS)


def start_review_verdicts(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str | None = None,
    available_now: bool = True,
    interval: str = "10 minutes",
) -> StreamingQuery:
    """Start appending verdicts of new files under ``source`` to the Parquet table ``sink``.

    With ``available_now`` the query processes every file not yet processed and stops (a
    scheduled incremental run); otherwise it polls every ``interval``. The checkpoint defaults
    to a new folder under the session's shared work folder; pass the same one on every run.
    """
    checkpoint = checkpoint or f"{run_dir(spark, 'review-verdicts')}/_checkpoint"
    writer = (
        verdict_rows(review_stream(spark, source))
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .partitionBy("year", "theme")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start(sink)
