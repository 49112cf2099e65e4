"""Review verdicts kept current by the stream equal the batch verdicts, file by file."""

import uuid

from pyspark.sql import functions as F

from tests import sqlcheck
from tidewright.operators.qc import rule_verdicts
from tidewright.session import work_dir
from tidewright.streaming.reviews import REVIEW_SCHEMA, VERDICT_COLUMNS, start_review_verdicts
from tidewright.tables import read_table


def _verdicts(df):
    return sqlcheck.spark_rows(df.select(*VERDICT_COLUMNS))


def test_each_export_processed_once(spark, odd):
    base = f"{work_dir(spark)}/stream-{uuid.uuid4().hex[:8]}"
    reviews = read_table(spark, odd, "qc_reviews").select(*[f.name for f in REVIEW_SCHEMA.fields])
    first = reviews.filter(F.col("year") <= 2023)
    second = reviews.filter((F.col("year") > 2023) | F.col("year").isNull())
    checkpoint = f"{base}/checkpoint"

    first.write.parquet(f"{base}/in/export-1")
    start_review_verdicts(spark, f"{base}/in/*", f"{base}/out", checkpoint).awaitTermination()
    got = spark.read.parquet(f"{base}/out")
    assert sqlcheck.difference(_verdicts(got), _verdicts(rule_verdicts(first))) == ""

    second.write.parquet(f"{base}/in/export-2")
    start_review_verdicts(spark, f"{base}/in/*", f"{base}/out", checkpoint).awaitTermination()
    got = spark.read.parquet(f"{base}/out")
    assert sqlcheck.difference(_verdicts(got), _verdicts(rule_verdicts(reviews))) == ""
