import os

import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_act_on_what_is_left(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = before = spark.read.parquet(f"{root}/documents.parquet")
    counts = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, root)
        assert docs.schema.names == before.schema.names
        docs = docs.cache()
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] > counts[3] == counts[4] > counts[0] / 2
    assert docs.filter(F.col("text").contains("[EMAIL]")).count() > 0
    assert docs.filter(F.col("text").rlike(r"[a-z0-9]@[a-z0-9]+\.")).count() == 0
    packed = corpus_pipeline.pack(spark, docs, root)
    assert packed.select("doc_id").distinct().count() == counts[4]


def test_odd_rows(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert corpus_pipeline.run(spark, root).count() > 0
