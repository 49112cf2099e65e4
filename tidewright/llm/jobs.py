"""Each document operator applied to its whole table, with production settings.

Every function takes the session and a folder of Parquet tables and returns one row per document,
page, conversation or piece.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewright.llm.alignment import align_vocabularies
from tidewright.llm.archive import archive_folder, build_index, find_captures, read_captures, write_archive
from tidewright.llm.collocations import mine_collocations
from tidewright.llm.contamination import find_contamination
from tidewright.llm.extraction import extract_main_text
from tidewright.llm.hosts import MEASURES, apply_host_rules
from tidewright.llm.likelihood import score_texts
from tidewright.llm.packing import pack_documents
from tidewright.llm.personal import KINDS, find_personal_data
from tidewright.llm.quality import KEEP_FROM, score_quality, train_quality_model
from tidewright.llm.repeats import remove_repeats
from tidewright.llm.similar import similar_documents
from tidewright.tables import read_table


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data per document: counts by kind, a digest of the spans of base kinds, and all
    spans as ``kind:start:end``."""
    found = find_personal_data(read_table(spark, root, "documents").select("doc_id", "text"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    base = [k.name for k in KINDS if k.base]
    counts = [count(k) for k in base]
    digest = F.sha2(listed(F.filter("spans", lambda s: s.kind.isin(base))), 256)
    return found.select("doc_id", *counts, digest.alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def benchmark_hits(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages per document: words hit, and how many items with a digest of their ids."""
    found = find_contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"), ["doc_id"])
    return found.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Rule measures per document, and whether it stays after its own and its host's verdict."""
    ruled = apply_host_rules(read_table(spark, root, "documents"), ["doc_id"])
    return ruled.select("doc_id", *MEASURES, "base_failed", "kept")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return pack_documents(read_table(spark, root, "documents"), with_ids=False)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, look each one up in the capture index, and read its record back."""
    pages = read_table(spark, root, "pages").select("page_id", "url", "html")
    folder = archive_folder(spark)
    index = build_index(write_archive(pages, folder), folder)
    records = read_captures(folder, find_captures(index, pages), with_payload=False)
    kind = pages.schema["page_id"].dataType
    return records.select(
        F.col("capture_id").cast(kind).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast(kind).alias("refers_to"),
    )


def is_held_out(doc_id: str, parts: int, part: int) -> Column:
    """Whether the CRC-32 of the id as text falls into the part kept away from training."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts == part


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score and verdict per document; a quarter of the labels is held out."""
    documents = read_table(spark, root, "documents").select("doc_id", "text", "n_chars")
    labels = read_table(spark, root, "labels").filter(~is_held_out("doc_id", 4, 2))
    model = train_quality_model(documents, labels, metadata=("n_chars",))
    scored = score_quality(documents, model, ["doc_id"])
    return scored.select("doc_id", is_held_out("doc_id", 4, 2).alias("held_out"), "score", (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"))


def text_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Log probabilities per document; a tenth of the documents is held out of training."""
    held_out = is_held_out("doc_id", 10, 0)
    scored = score_texts(read_table(spark, root, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def similar_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents linked by nine tenths of their three-word shingles."""
    return similar_documents(read_table(spark, root, "documents"), length=3, percent=90)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without the passages of 400 bytes that stand elsewhere too."""
    cut = remove_repeats(read_table(spark, root, "documents"), keep_first=False)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page, without menus, adverts and other furniture."""
    return extract_main_text(read_table(spark, root, "pages"), ["page_id", "url"])


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return mine_collocations(read_table(spark, root, "documents"))


def token_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two vocabularies align in every document."""
    return align_vocabularies(read_table(spark, root, "documents"))
