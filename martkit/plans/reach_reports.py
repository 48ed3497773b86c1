"""Reach reports: the delivery-reach job and the coverage figures built on it.

Each report takes a session and the folder holding the source tables and returns a DataFrame.
Reports are stated as of ``REPORT_AS_OF`` (the close of the 2025 order period) unless another
``as_of`` is given; the order times are local wall-clock times, so ``as_of`` is one too.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions.text import decimal_or_null, is_decimal_text
from martkit.functions.wkt import polygon_rings, ring_area, vertex_count, with_parsed_wkt, wkt_status
from martkit.operators.quarantine import quarantine
from martkit.session import scratch_folder
from martkit.operators.spatial import points_in_polygons
from martkit.plans import reach
from martkit.sources.tables import SourceTables

REPORT_AS_OF = "2026-01-01 00:00:00"
# The metro of the one-metro report.
FOCUS_METRO = "Port Calder-Brinmoor"
# Activity windows compared by the lookback report, in days.
LOOKBACK_CHOICES = (30, 90, 380)
# Relative standard deviation asked of the distinct-count sketches.
SKETCH_RSD = 0.01


def _zones(t: SourceTables, metros: Sequence[str] | None = None) -> DataFrame:
    return reach.eligible_zones(t.restaurant, t.geom, t.postal_code_dim, metros)


def _diners(t: SourceTables, as_of: str, lookback_days: int = reach.DEFAULT_LOOKBACK_DAYS,
            metros: Sequence[str] | None = None, with_last_order: bool = False) -> DataFrame:
    return reach.active_diners(t.diner_order_agg, t.diner_last_address, t.login_user,
                               t.postal_code_dim, as_of, lookback_days, metros, with_last_order)


def delivery_reach(spark: SparkSession, folder: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """(diner_id, restaurant_id) for every active diner row inside an eligible zone of its metro."""
    return reach.delivery_reach(SourceTables(spark, folder), as_of)


def delivery_reach_one_metro(spark: SparkSession, folder: str, as_of: str = REPORT_AS_OF,
                             metro: str = FOCUS_METRO) -> DataFrame:
    """Delivery reach with both zones and diners restricted to one metro before the join."""
    return reach.delivery_reach(SourceTables(spark, folder), as_of, metros=[metro])


def delivery_reach_count(spark: SparkSession, folder: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """One row: the number of delivery pairs, repeats counted."""
    t = SourceTables(spark, folder)
    return reach.delivery_coverage(_zones(t), _diners(t, as_of)).totals([], {"n_pairs": (F.count(F.lit(1)), F.sum)})


def eligible_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (restaurant_id, wkt, cbsa_name) of zones that may receive diners."""
    return _zones(SourceTables(spark, folder))


def active_diners(spark: SparkSession, folder: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """(diner_id, lat, lon, cbsa_name) of recently active diners; the point side of reach."""
    return _diners(SourceTables(spark, folder), as_of)


def last_order_per_diner(spark: SparkSession, folder: str) -> DataFrame:
    """Each diner email's latest order time; NULL emails form one group."""
    doa = SourceTables(spark, folder).diner_order_agg
    return (doa.groupBy(F.col("diner_email").alias("email"))
            .agg(F.max("last_order_date_ct").alias("last_order_date")))


def points_by_metro(spark: SparkSession, folder: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Per metro, the list of its active diner points sorted by (diner_id, lat, lon).

    The list is the requested output, so one row holds a whole metro's points; the partial
    aggregate builds per-partition pieces first. The reach join itself never builds these lists.
    """
    d = _diners(SourceTables(spark, folder), as_of)
    return (d.groupBy("cbsa_name")
            .agg(F.sort_array(F.collect_list(F.struct("diner_id", "lat", "lon"))).alias("points"))
            .withColumn("n_points", F.size("points").cast("bigint")))


def zone_candidates(spark: SparkSession, folder: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Each eligible zone with the number of active-diner rows of its metro it would have to test.

    Counting per metro first means no point list is ever attached to a zone.
    """
    t = SourceTables(spark, folder)
    per_metro = _diners(t, as_of).groupBy("cbsa_name").agg(F.count(F.lit(1)).alias("n_candidates"))
    return _zones(t).join(per_metro, "cbsa_name").select(
        "restaurant_id", "wkt", "cbsa_name", "n_candidates")


def point_in_polygon_join(spark: SparkSession, folder: str, contains=None) -> DataFrame:
    """Every diner address row paired with every POLYGON zone row containing it, any metro.

    ``contains(wkt, x, y)`` optionally supplies the containment predicate (see
    :func:`martkit.operators.spatial.points_in_polygons`).
    """
    t = SourceTables(spark, folder)
    points = t.diner_last_address.select(
        "diner_id", decimal_or_null(F.col("lon")).alias("x"), decimal_or_null(F.col("lat")).alias("y"))
    zones = t.geom.where(F.col("g").startswith("POLYGON")).select("cust_id", "g")
    return points_in_polygons(points, zones, x="x", y="y", wkt="g", contains=contains,
                              keep=["diner_id", "cust_id"])


def reach_per_restaurant(spark: SparkSession, folder: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Per restaurant with a pair: pair rows and distinct diners reached."""
    t = SourceTables(spark, folder)
    return (reach.repeatable_pairs(_zones(t), _diners(t, as_of)).groupBy("restaurant_id")
            .agg(F.count(F.lit(1)).alias("n_pairs"), reach.distinct_partners("diner_id").alias("n_diners")))


def reach_distinct_diners_approx(spark: SparkSession, folder: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Per restaurant with a pair: a HyperLogLog estimate of distinct diners reached."""
    return (delivery_reach(spark, folder, as_of).groupBy("restaurant_id")
            .agg(F.approx_count_distinct("diner_id", SKETCH_RSD).cast("double").alias("approx_diners")))


def active_diners_by_metro(spark: SparkSession, folder: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Per metro: active-diner rows and distinct diners."""
    return (_diners(SourceTables(spark, folder), as_of).groupBy("cbsa_name")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("diner_id").alias("n_diners")))


def active_diners_approx_by_metro(spark: SparkSession, folder: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Per metro: a HyperLogLog estimate of distinct active diners."""
    return (_diners(SourceTables(spark, folder), as_of).groupBy("cbsa_name")
            .agg(F.approx_count_distinct("diner_id", SKETCH_RSD).cast("double").alias("approx_diners")))


def reach_per_metro(spark: SparkSession, folder: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Per metro of the postal dimension: active diners, eligible restaurants, pairs, diners reached.

    The pairs are attributed to the diner's metro, which the join also requires of the zone.
    """
    t = SourceTables(spark, folder)
    zones = _zones(t)
    diners = _diners(t, as_of)
    coverage = reach.delivery_coverage(zones, diners)
    metros = t.postal_code_dim.where(F.col("cbsa_name").isNotNull()).select("cbsa_name").distinct()
    n_active = diners.groupBy("cbsa_name").agg(F.count_distinct("diner_id").alias("n_active_diners"))
    n_rest = zones.groupBy("cbsa_name").agg(F.count_distinct("restaurant_id").alias("n_restaurants"))
    n_pairs = coverage.totals(["cbsa_name"], {"n_pairs": (F.count(F.lit(1)), F.sum)})
    n_reached = coverage.reached(["cbsa_name", "diner_id"]).groupBy("cbsa_name").agg(F.count(F.lit(1)).alias("n_reached"))
    out = metros.join(n_active, "cbsa_name", "left").join(n_rest, "cbsa_name", "left") \
        .join(n_pairs, "cbsa_name", "left").join(n_reached, "cbsa_name", "left")
    return out.select("cbsa_name", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                     for c in ("n_active_diners", "n_restaurants", "n_pairs", "n_reached")])


def unserved_active_diners(spark: SparkSession, folder: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Distinct located active diners that no eligible zone of their metro contains."""
    t = SourceTables(spark, folder)
    keys = ["diner_id", "lat", "lon", "cbsa_name"]
    diners = _diners(t, as_of).where(F.col("lat").isNotNull() & F.col("lon").isNotNull()) \
        .select(*keys).distinct()
    served = reach.delivery_coverage(_zones(t), diners).reached(keys)
    return diners.join(served, keys, "left_anti")


def overlapping_zone_pairs(spark: SparkSession, folder: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Diner-restaurant pairs that occur more than once, with how often."""
    t = SourceTables(spark, folder)
    return (reach.repeatable_pairs(_zones(t), _diners(t, as_of)).where("repeatable").groupBy("diner_id", "restaurant_id")
            .agg(F.count(F.lit(1)).alias("n_times")).where(F.col("n_times") > 1))


def diner_restaurant_choice(spark: SparkSession, folder: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """For every distinct active diner: how many distinct restaurants can deliver there (0 included)."""
    t = SourceTables(spark, folder)
    diners = _diners(t, as_of)
    pairs = reach.repeatable_pairs(_zones(t), diners)
    choice = pairs.groupBy("diner_id").agg(reach.distinct_partners("restaurant_id").alias("n_restaurants"))
    return (diners.select("diner_id").distinct().join(choice, "diner_id", "left")
            .select("diner_id", F.coalesce("n_restaurants", F.lit(0)).cast("bigint").alias("n_restaurants")))


def reach_by_lookback(spark: SparkSession, folder: str, as_of: str = REPORT_AS_OF,
                      lookbacks: Sequence[int] = LOOKBACK_CHOICES) -> DataFrame:
    """Pairs, diners and restaurants reached under several activity windows, from one spatial join.

    The join takes the longest window, and each diner carries its email's latest order time. A diner (or
    restaurant) is reached under a window when its latest paired order time is inside it, so each window is
    a conditional count over one row per restaurant and one row per reached diner.
    """
    t = SourceTables(spark, folder)
    coverage = reach.delivery_coverage(_zones(t), _diners(t, as_of, max(lookbacks), with_last_order=True))
    as_of_lit = reach.as_of_literal(as_of)
    cutoffs = {days: as_of_lit - F.make_dt_interval(F.lit(days)) for days in lookbacks}
    pairs = {f"p{d}": (F.count(F.when(F.col("last_order_date") >= cutoffs[d], 1)), F.sum) for d in lookbacks}
    restaurants = coverage.totals(["restaurant_id"], {"latest": (F.max("last_order_date"), F.max), **pairs})
    diners = coverage.reached(["diner_id", "last_order_date"]).groupBy("diner_id").agg(F.max("last_order_date").alias("latest"))

    def within(prefix: str) -> list[Column]:
        return [F.count(F.when(F.col("latest") >= cutoffs[d], 1)).alias(f"{prefix}{d}") for d in lookbacks]
    wide = restaurants.agg(*[F.sum(p).alias(p) for p in pairs], *within("r")).crossJoin(diners.agg(*within("d")))
    rows = F.explode(F.array(*[F.struct(F.lit(d).cast("int").alias("lookback_days"),
                                        F.coalesce(F.col(f"p{d}"), F.lit(0)).cast("bigint").alias("n_pairs"),
                                        F.col(f"d{d}").alias("n_diners"),
                                        F.col(f"r{d}").alias("n_restaurants")) for d in lookbacks]))
    return wide.select(rows.alias("r")).select("r.*")


def classify_zones(geom: DataFrame) -> DataFrame:
    """Each distinct (cust_id, g) with its WKT status, eligibility of its text and vertex count."""
    parsed = with_parsed_wkt(geom.select("cust_id", "g").distinct(), "g", "status", "_rings")
    return parsed.select(
        "cust_id", "g", "status",
        F.coalesce(F.col("g").startswith("POLYGON"), F.lit(False)).alias("eligible_text"),
        F.when(F.col("status").isin("polygon", "multipolygon"), vertex_count(F.col("_rings")))
        .cast("int").alias("n_vertices"))


def zone_validation(spark: SparkSession, folder: str, quarantine_at: str | None = None) -> DataFrame:
    """Classify every zone text; rows whose status is not 'polygon' are copied to a quarantine
    table (under the checkpoint folder unless ``quarantine_at`` is given). Returns all rows."""
    checked = classify_zones(SourceTables(spark, folder).geom)
    target = quarantine_at or f"{scratch_folder(spark, 'zone-quarantine')}"
    quarantine(checked, F.col("status") != "polygon", target, mode="overwrite")
    return checked


def zone_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Rings, vertices, outer bounding box and planar area of each well-formed eligible zone."""
    zones = _zones(SourceTables(spark, folder)).select("restaurant_id", "wkt").distinct()
    rings = polygon_rings(F.col("wkt"))
    outer = F.try_element_at(F.col("_rings"), F.lit(1))
    holes = F.slice(F.col("_rings"), 2, F.size(F.col("_rings")))
    with_rings = zones.withColumn("_rings", rings).where(F.col("_rings").isNotNull())
    return with_rings.select(
        "restaurant_id", "wkt",
        F.size("_rings").cast("int").alias("n_rings"),
        vertex_count(F.col("_rings")).cast("int").alias("n_vertices"),
        F.array_min(F.transform(outer, lambda v: v["x"])).alias("min_x"),
        F.array_min(F.transform(outer, lambda v: v["y"])).alias("min_y"),
        F.array_max(F.transform(outer, lambda v: v["x"])).alias("max_x"),
        F.array_max(F.transform(outer, lambda v: v["y"])).alias("max_y"),
        (ring_area(outer) - F.aggregate(holes, F.lit(0.0), lambda acc, r: acc + ring_area(r))).alias("area"))


def restaurants_without_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Restaurants passing the delivery filters, in a known metro, with no usable POLYGON zone."""
    t = SourceTables(spark, folder)
    rest = t.restaurant.where((F.col("test_restaurant") == F.lit(False))
                              & F.col("package_state_type_id").isin(list(reach.ALLOWED_PACKAGE_STATES)))
    postal = t.postal_code_dim.where(F.col("cbsa_name").isNotNull())
    candidates = rest.join(postal, F.col("zip") == F.col("postal_code")).select("cust_id", "cbsa_name")
    usable = (t.geom.where(F.col("g").startswith("POLYGON"))
              .where(wkt_status(F.col("g")) == "polygon").select("cust_id"))
    return candidates.join(usable, "cust_id", "left_anti")


def diner_coordinate_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Address rows per coordinate status: missing, not_numeric, zero, out_of_range or ok."""
    a = SourceTables(spark, folder).diner_last_address
    lat, lon = decimal_or_null(F.col("lat")), decimal_or_null(F.col("lon"))
    status = (F.when(F.col("lat").isNull() | F.col("lon").isNull(), "missing")
              .when(~is_decimal_text(F.col("lat")) | ~is_decimal_text(F.col("lon")), "not_numeric")
              .when((lat == 0) & (lon == 0), "zero")
              .when((F.abs(lat) > 90) | (F.abs(lon) > 180), "out_of_range")
              .otherwise("ok"))
    return a.groupBy(status.alias("status")).agg(F.count(F.lit(1)).alias("n_rows"))


def unknown_postal_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Per source table and zip: rows whose zip is NULL or absent from the postal dimension."""
    t = SourceTables(spark, folder)
    known = t.postal_code_dim.select(F.col("postal_code").alias("zip"))
    parts = []
    for source, df in (("restaurant", t.restaurant), ("diner_last_address", t.diner_last_address)):
        counted = df.groupBy("zip").agg(F.count(F.lit(1)).alias("n_rows"))
        unknown = counted.join(known, "zip", "left_anti")
        parts.append(unknown.select(F.lit(source).alias("source"), "zip", "n_rows"))
    return parts[0].unionByName(parts[1])


def diners_with_several_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Diners whose last-address table holds more than one distinct address, with row counts.

    Each extra address repeats the diner in the reach pairs, so these rows explain repeated pairs.
    """
    a = SourceTables(spark, folder).diner_last_address
    address = F.struct("zip", "lat", "lon")
    return (a.groupBy("diner_id")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct(address).alias("n_addresses"))
            .where(F.col("n_addresses") > 1))
