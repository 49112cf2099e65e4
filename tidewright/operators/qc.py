"""QC gating and QC reports.

The publish rule is evaluated on the review rows before any join, so only keys and per-id
counts shuffle; the gate then needs a single equi-join on ``(region, theme, year, ogc_fid)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewright.functions import qc as rules
from tidewright.operators.ids import assign_ids

SCOPE = ("region", "theme", "year")
REVIEW_KEY = (*SCOPE, "ogc_fid")


def review_summary(qc: DataFrame) -> DataFrame:
    """One row per reviewed feature: review count and publish-rule passes."""
    flagged = qc.select(*REVIEW_KEY, rules.qc_publish_rule("qcstatus").alias("passed"))
    return flagged.groupBy(*REVIEW_KEY).agg(
        F.count(F.lit(1)).alias("n_reviews"), F.count_if("passed").alias("n_passed")
    )


def with_publish_multiplicity(features: DataFrame, qc: DataFrame) -> DataFrame:
    """Attach ``reviewed`` and ``copies``: how often the compile gate emits each row.

    A row without a review is emitted once; a reviewed row once per passing review (so
    possibly zero times). A scope without any review has no reviewed rows, so every row
    there is emitted once, which is the no-QC-table case.
    """
    summary = review_summary(qc).select(*REVIEW_KEY, "n_passed")
    joined = features.join(summary, list(REVIEW_KEY), "left")
    return joined.withColumn("reviewed", F.col("n_passed").isNotNull()).withColumn(
        "copies", F.coalesce(F.col("n_passed"), F.lit(1))
    ).drop("n_passed")


def qc_gate(features: DataFrame, qc: DataFrame | None = None) -> DataFrame:
    """Keep features that are unreviewed or pass review, repeated once per passing review.

    ``features`` must carry ``region, theme, year, ogc_fid``. Without a QC table every row
    is kept once (and no join is planned).
    """
    if qc is None or "qcstatus" not in qc.columns:
        return features.withColumn("reviewed", F.lit(False))
    marked = with_publish_multiplicity(features, qc).filter(F.col("copies") > 0)
    return marked.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).drop(
        "_copy", "copies"
    )


def publish_counts(features: DataFrame, qc: DataFrame) -> DataFrame:
    """Rows the gate would emit per region and theme, without materialising the copies."""
    marked = with_publish_multiplicity(features, qc)
    return (
        marked.groupBy("region", "theme")
        .agg(F.sum("copies").alias("n"))
        .filter(F.col("n") > 0)
    )


def qc_progress(features: DataFrame, qc: DataFrame) -> DataFrame:
    """Per region, theme and year: features, reviewed features, rows published, and reviews
    whose id matches no feature."""
    ids = features.select(*REVIEW_KEY).withColumn("_src", F.lit(True))
    summary = review_summary(qc)
    both = ids.join(summary, list(REVIEW_KEY), "full_outer")
    src = F.col("_src").isNotNull()
    rev = F.col("n_reviews").isNotNull()
    return (
        both.groupBy(*SCOPE)
        .agg(
            F.count_if(src).alias("features"),
            F.count_if(src & rev).alias("reviewed"),
            F.sum(F.when(src, F.coalesce(F.col("n_passed"), F.lit(1))).otherwise(0)).alias("published"),
            F.sum(F.when(~src, F.col("n_reviews")).otherwise(0)).alias("orphan_reviews"),
        )
        .filter(F.col("features") > 0)
    )


def rule_verdicts(qc: DataFrame) -> DataFrame:
    """Both verdicts for every review row."""
    return qc.withColumn("publish", rules.qc_publish_rule("qcstatus")).withColumn(
        "baseline", rules.qc_baseline_rule("qcstatus")
    )


def rule_disagreement(qc: DataFrame) -> DataFrame:
    """Per scope: reviews, and how many pass only one rule or both."""
    v = rule_verdicts(qc)
    return v.groupBy(*SCOPE).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("publish") & ~F.col("baseline")).alias("publish_only"),
        F.count_if(~F.col("publish") & F.col("baseline")).alias("baseline_only"),
        F.count_if(F.col("publish") & F.col("baseline")).alias("both"),
    )


def checklist_elements(qc: DataFrame) -> DataFrame:
    """One row per checklist element of every review whose text parses as a JSON array."""
    items = rules.checklist_items("qcstatus")
    return qc.select("*", F.posexplode(items).alias("pos", "item"))


def failing_checks(qc: DataFrame, accepted: tuple[str, ...] = rules.BASELINE_ACCEPTED) -> DataFrame:
    """Rank checklist titles by how often they fail the baseline rule."""
    el = checklist_elements(qc.select("qcstatus"))
    title_is_text = F.schema_of_variant(F.try_variant_get("item", "$.title", "variant")) == "STRING"
    checked = el.filter(
        F.startswith(F.schema_of_variant("item"), F.lit("OBJECT"))
        & title_is_text
        & ~F.contains(F.lower(rules.item_title(F.col("item"))), F.lit("remark"))
    )
    per_title = checked.groupBy(rules.item_title(F.col("item")).alias("title")).agg(
        F.count(F.lit(1)).alias("checked"),
        F.count_if(~rules.baseline_item_passes(F.col("item"), accepted)).alias("failed"),
    )
    # Titles are free text, so their number is not bounded by the checklist template: the
    # rank is a dense numbering over a range-partitioned sort, not a window in one task.
    ranked = assign_ids(per_title, [F.desc("failed"), F.asc("title")], id_col="rank")
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def checklist_sample(qc: DataFrame, n: int = 1) -> DataFrame:
    """The non-remark items of the first ``n`` reviews passing the baseline rule."""
    first = (
        qc.filter(rules.qc_baseline_rule("qcstatus"))
        .orderBy("region", "theme", "year", "ogc_fid", "reviewed_at")
        .limit(n)
    )
    el = checklist_elements(first)
    keep = F.startswith(F.schema_of_variant("item"), F.lit("OBJECT")) & ~F.contains(
        F.lower(F.coalesce(rules.item_title(F.col("item")), F.lit(""))), F.lit("remark")
    )
    return el.filter(keep).select(
        "region",
        "ogc_fid",
        F.col("pos").cast("int").alias("pos"),
        rules.item_title(F.col("item")).alias("title"),
        rules.item_value_text(F.col("item")).alias("value"),
    )
