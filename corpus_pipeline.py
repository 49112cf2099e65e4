"""From raw documents to packed training sequences.

Five stages, each working on all that the one before kept: documents of poor quality go, one
document of each group of near duplicates stays, documents with benchmark passages go, personal data
is masked, and what remains is tokenised and packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewright.llm.contamination import drop_contaminated
from tidewright.llm.jobs import is_held_out
from tidewright.llm.packing import pack_documents
from tidewright.llm.personal import redact
from tidewright.llm.quality import KEEP_FROM, score_quality, train_quality_model
from tidewright.llm.similar import keep_one_of_each
from tidewright.llm.storage import stored
from tidewright.tables import read_table

SCORE = "__quality_score"


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the classifier rejects; a quarter of the labels is never learned from."""
    labels = read_table(spark, root, "labels").filter(~is_held_out("doc_id", 4, 2))
    model = train_quality_model(docs, labels, metadata=("n_chars",))
    return score_quality(docs, model, docs.columns, into=SCORE).filter(F.col(SCORE) >= KEEP_FROM).select(*docs.columns)


def keep_distinct(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first document of each group that shares four fifths of its five-word shingles."""
    return keep_one_of_each(docs, length=5, percent=80)


def keep_unseen(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return drop_contaminated(docs, read_table(spark, root, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data by its kind, and bring the character count up to date."""
    size = F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), F.col("n_chars"))
    return redact(docs).withColumn("n_chars", size).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Place every token of the remaining documents in a training sequence."""
    return pack_documents(docs)


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_distinct),
    ("decontamination", keep_unseen),
    ("personal data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents in ``root``; each result is written before the next starts."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
