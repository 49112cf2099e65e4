"""Reports on mapped land: overlaps, patches, gains and losses, restoration and stand history.

All take valid Polygon and MultiPolygon features; how many were left out, and why, is written beside
each result. Areas are in hectares on a sphere with the earth's surface, with polygon edges straight
in longitude and latitude.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewright.functions import geometry as G
from tidewright.operators import land as L
from tidewright.operators.graph import connected_groups
from tidewright.plans.compile import COMPILED_YEAR
from tidewright.session import run_dir, stored
from tidewright.tables import source_table

# Overlaps below this many hectares are rounding, not land.
LEAST_SHARED_HA = 0.0005


def valid_features(rows: DataFrame, name: str, keys: list[str]) -> DataFrame:
    """``keys`` and ``piece`` of the valid polygons of ``rows``. How many rows were taken in, invalid,
    empty or of another type is written to the run's report."""
    marked = stored(L.with_pieces(rows.select(*keys, "geometry", F.col("geometry.type").alias("kind"), (G.vertex_count("geometry") == 0).alias("empty"))), name)
    polygonal = F.col("kind").isin(*G.POLYGONAL)
    outcome = F.when(F.col("piece").isNotNull(), "taken in").when(~F.coalesce(polygonal, F.lit(False)), "not a polygon").when(F.col("empty"), "empty").otherwise("invalid")
    marked.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("features")).write.parquet(run_dir(rows.sparkSession, f"{name}-report"))
    return marked.filter("piece IS NOT NULL").select(*keys, "piece")


def both_themes(spark: SparkSession, root: str) -> DataFrame:
    """Region, year, id and geometry of the existing and potential features."""
    columns = ["theme", "region", "year", "ogc_fid", "geometry"]
    existing, potensi = (source_table(spark, root, t).withColumn("theme", F.lit(t)).select(*columns) for t in ("existing", "potensi"))
    return existing.unionByName(potensi)


def overlaps(features: DataFrame) -> DataFrame:
    """Pairs of features of one region with land in common (see :func:`run_overlap_check`)."""
    shapes, members = L.numbered_shapes(features, ["region"])
    sizes = shapes.select("region", "shape", L.kernel("hectares", "piece").alias("size"))
    between = L.overlapping(shapes, "shape", ["region"]).select("region", "a", "b", "hectares")
    alike = sizes.select("region", F.col("shape").alias("a"), F.col("shape").alias("b"), F.col("size").alias("hectares"))
    least = F.least("size_a", "size_b")

    def side(name: str) -> DataFrame:
        held = members.join(sizes, ["region", "shape"])
        return held.select("region", F.col("shape").alias(name), F.struct("theme", "ogc_fid").alias(f"id_{name}"), F.col("size").alias(f"size_{name}"))

    pairs = between.filter(F.col("hectares") >= LEAST_SHARED_HA).union(alike).join(side("a"), ["region", "a"]).join(side("b"), ["region", "b"])
    # Two features with one outline meet twice, in either order; 'existing' sorts before 'potensi'.
    pairs = pairs.filter((F.col("a") != F.col("b")) | (F.col("id_a") < F.col("id_b")))
    one, two = F.least("id_a", "id_b"), F.greatest("id_a", "id_b")
    return pairs.select(
        "region", one["theme"].alias("theme_a"), one["ogc_fid"].alias("fid_a"), two["theme"].alias("theme_b"), two["ogc_fid"].alias("fid_b"),
        F.col("hectares").alias("shared_ha"), F.least(F.col("hectares") / least, F.lit(1.0)).alias("share"),
    )


def run_overlap_check(spark: SparkSession, root: str, year: int = COMPILED_YEAR) -> DataFrame:
    """Features of one region that overlap, which reviewers must settle before the year is published.

    One row per pair, with the land in common and its share of the smaller feature.
    """
    rows = both_themes(spark, root).filter(F.col("year") == year)
    return overlaps(valid_features(rows, "overlap-check", ["theme", "region", "ogc_fid"]))


def patches(features: DataFrame) -> DataFrame:
    """Contiguous patches of touching features (see :func:`run_mangrove_patches`)."""
    shapes, members = L.numbered_shapes(features)
    groups = connected_groups(L.touching(shapes, "shape")).withColumnRenamed("node", "shape")
    of_shape = stored(shapes.join(groups, "shape", "left").select("shape", F.coalesce("first", "shape").alias("patch"), "piece"), "patches")
    land = L.cover(L.deal(of_shape, ["patch"]), ["patch"])
    sizes = land.groupBy("patch").agg(F.sum(L.kernel("hectares", "piece")).alias("area_ha"))
    # Distinct regions are counted in two steps, so that no patch gathers its features.
    regional = members.join(of_shape.drop("piece"), "shape").groupBy("patch", "region").agg(F.count(F.lit(1)).alias("n"), F.min("ogc_fid").alias("ogc_fid"))
    totals = regional.groupBy("patch").agg(
        F.min(F.struct("region", "ogc_fid")).alias("head"), F.sum("n").alias("features"), F.count(F.lit(1)).alias("regions")
    )
    return totals.join(sizes, "patch").select("head.region", "head.ogc_fid", "features", "regions", "area_ha")


def run_mangrove_patches(spark: SparkSession, root: str, year: int = COMPILED_YEAR) -> DataFrame:
    """Contiguous patches of existing mangrove across region borders, named after their first feature,
    with the number of features and regions and the land they cover."""
    rows = source_table(spark, root, "existing").filter(F.col("year") == year)
    return patches(valid_features(rows, "mangrove-patches", ["region", "ogc_fid"]))


def changes(features: DataFrame) -> DataFrame:
    """Land per region and year, and what was gained and lost since the year before it on the map."""
    land = stored(L.cover(L.deal(features, ["region", "year"]), ["region", "year"]), "land")
    sizes = land.groupBy("region", "year").agg(F.sum(L.kernel("hectares", "piece")).alias("area_ha"))
    order = Window.partitionBy("region").orderBy("year")
    years = stored(sizes.select("*", F.lag("year").over(order).alias("since"), F.lag("area_ha").over(order).alias("before_ha")), "years")
    now = land.join(years.select("region", "year", "since"), ["region", "year"])
    before = land.select("region", "cell", F.col("year").alias("since"), F.col("piece").alias("before"))
    kept = now.join(before, ["region", "cell", "since"]).groupBy("region", "year").agg(F.sum(L.kernel("hectares", L.kernel("common", "piece", "before"))).alias("kept_ha"))
    stayed = F.when(F.col("since").isNotNull(), F.coalesce("kept_ha", F.lit(0.0)))
    return years.join(kept, ["region", "year"], "left").select(
        "region", "year", "since", "area_ha",
        F.greatest(F.col("area_ha") - stayed, F.lit(0.0) * stayed).alias("gained_ha"),
        F.greatest(F.col("before_ha") - stayed, F.lit(0.0) * stayed).alias("lost_ha"),
    )


def run_mangrove_change(spark: SparkSession, root: str) -> DataFrame:
    """Mangrove land that each region gained and lost from one map year to the next."""
    return changes(valid_features(source_table(spark, root, "existing"), "mangrove-change", ["region", "year"]))


def restoration(potential: DataFrame, existing: DataFrame, year: int) -> DataFrame:
    """What has become of potential land by ``year`` (see :func:`run_restoration_progress`)."""
    rows = potential.select(F.lit("potensi").alias("theme"), "region", "year", "piece").unionByName(
        existing.select(F.lit("existing").alias("theme"), F.lit("").alias("region"), "year", "piece")
    )
    by = ["theme", "region", "year"]
    land = stored(L.cover(L.deal(rows, by), by), "land")
    mangrove = land.filter("theme = 'existing'")
    then = mangrove.select("cell", "year", F.col("piece").alias("then"))
    now = mangrove.filter(F.col("year") == year).select("cell", F.col("piece").alias("now"))
    joined = land.filter("theme = 'potensi'").join(then, ["cell", "year"], "left").join(now, "cell", "left")
    parts = joined.withColumn("open", L.kernel("without", "piece", "then"))
    total = parts.groupBy("region", "year").agg(
        F.sum(L.kernel("hectares", "piece")).alias("potential_ha"),
        F.sum(L.kernel("hectares", L.kernel("common", "piece", "then"))).alias("already_ha"),
        F.sum(L.kernel("hectares", L.kernel("common", "open", "now"))).alias("restored_ha"),
    )
    waiting = F.greatest(F.col("potential_ha") - F.col("already_ha") - F.col("restored_ha"), F.lit(0.0))
    return total.select("*", waiting.alias("waiting_ha"))


def run_restoration_progress(spark: SparkSession, root: str, year: int = COMPILED_YEAR) -> DataFrame:
    """Of the land that each region mapped as potential mangrove in past years: what was mangrove
    already, what has become mangrove by ``year``, and what still waits."""
    potential = source_table(spark, root, "potensi").filter(F.col("year") < year)
    return restoration(
        valid_features(potential, "potential-land", ["region", "year"]),
        valid_features(source_table(spark, root, "existing").filter(F.col("year") <= year), "mangrove-land", ["year"]),
        year,
    )


def stands(features: DataFrame) -> DataFrame:
    """Features of all years with the first feature of their stand (see :func:`run_stand_history`)."""
    shapes, members = L.numbered_shapes(features)
    sizes = shapes.select("shape", L.kernel("square_degrees", "piece").alias("size"))
    larger = F.greatest("size_a", "size_b")
    pairs = L.overlapping(shapes, "shape").join(sizes.select(F.col("shape").alias("a"), F.col("size").alias("size_a")), "a").join(
        sizes.select(F.col("shape").alias("b"), F.col("size").alias("size_b")), "b"
    )
    groups = connected_groups(pairs.filter(2 * F.col("square_degrees") > larger).select("a", "b")).withColumnRenamed("node", "shape")
    placed = stored(members.join(groups, "shape", "left").withColumn("stand", F.coalesce("first", "shape")), "stands")
    head = placed.groupBy("stand").agg(F.min(F.struct("year", "region", "ogc_fid")).alias("head"))
    return placed.join(head, "stand").select(
        "region", "year", "ogc_fid", F.col("head.region").alias("stand_region"), F.col("head.year").alias("stand_year"), F.col("head.ogc_fid").alias("stand_fid")
    )


def run_stand_history(spark: SparkSession, root: str) -> DataFrame:
    """One common id per mangrove stand over all map years: features that share more than half of the
    area of each, or are linked by such pairs, show the same stand."""
    return stands(valid_features(source_table(spark, root, "existing"), "stand-history", ["region", "year", "ogc_fid"]))


def area_totals(rows: DataFrame) -> DataFrame:
    """Declared and measured area by province and density, with subtotals (see :func:`run_area_report`)."""

    def plain(name: str):
        trimmed = F.lower(F.regexp_replace(name, r"(?U)^\s+|\s+$", ""))
        return F.coalesce(F.nullif(trimmed, F.lit("")), F.lit("unknown"))

    measured = L.with_pieces(rows.select(plain("prov").alias("province"), plain("kttj").alias("density"), "lsmgr", "geometry"))
    declared = F.when(F.col("lsmgr") > 0, F.col("lsmgr"))
    totals = measured.rollup("province", "density").agg(
        F.grouping_id().alias("level"),
        F.count(F.lit(1)).alias("features"),
        F.coalesce(F.sum(declared).cast("double"), F.lit(0.0)).alias("declared_ha"),
        F.count_if(declared.isNull()).alias("undeclared"),
        F.sum(L.kernel("hectares", "piece")).alias("measured_ha"),
    )
    level = F.element_at(F.array(F.lit("density"), F.lit("province"), F.lit("country"), F.lit("country")), F.col("level").cast("int") + 1)
    # One pass gives all levels; a level's own columns stand for 'all' above it.
    return totals.filter("features > 0").select(
        level.alias("level"), F.coalesce("province", F.lit("all")).alias("province"), F.coalesce("density", F.lit("all")).alias("density"),
        "features", "declared_ha", "undeclared", "measured_ha",
    )


def run_area_report(spark: SparkSession, root: str, year: int = COMPILED_YEAR) -> DataFrame:
    """Mapped mangrove area of the year by province and canopy density, as declared and as measured."""
    rows = source_table(spark, root, "existing").filter((F.col("year") == year) & F.col("geometry").isNotNull())
    return area_totals(rows)
