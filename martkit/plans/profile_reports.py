"""Reports over the profile export: scans, flattened nested arrays, audits and current profiles.

Each report takes a session and the folder holding ``profile_lines`` and returns a DataFrame.
Records are parsed once per report with the declared layout (:mod:`martkit.sources.profiles`);
nested arrays are flattened with ``explode`` and aggregated with partial (map-side) aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martkit.functions.paths import label_by_rules
from martkit.functions.text import is_blank
from martkit.functions.timestamps import parse_iso_or_epoch
from martkit.operators.quarantine import quarantine
from martkit.session import scratch_folder
from martkit.sources import profiles as P
from martkit.sources.tables import SourceTables

# Relative standard deviation asked of the distinct-count sketches.
SKETCH_RSD = 0.01


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return SourceTables(spark, folder).profile_lines


def parsed_profiles(spark: SparkSession, folder: str, keep: tuple[str, ...] = ("source_path",),
                    with_position: bool = False, fields: tuple[str, ...] | None = None) -> DataFrame:
    """Every record of the export parsed with the declared layout, or with only some ``fields`` of it."""
    layout = P.PROFILE_LAYOUT if fields is None else T.StructType([P.PROFILE_LAYOUT[name] for name in fields])
    return P.parse_profile_lines(_lines(spark, folder), keep=keep, layout=layout, with_position=with_position)


def json_scan_nested(spark: SparkSession, folder: str) -> DataFrame:
    """Source file plus the compact view of each parsed record."""
    recs = parsed_profiles(spark, folder)
    return recs.select("source_path", *P.profile_summary_columns(recs))


def json_scan_inferred(spark: SparkSession, folder: str) -> DataFrame:
    """The export read with a layout inferred from the whole batch.

    The layout is the merge of every record's shape, computed by a distributed aggregate whose
    result is one short type string; the records are then parsed with it.
    """
    return P.parse_inferred(_lines(spark, folder))


def label_by_source_path(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct source file of the export with its brand label."""
    paths = _lines(spark, folder).select("source_path").distinct()
    return paths.select("source_path", label_by_rules(F.col("source_path")).alias("brand"))


def ingest_with_quarantine(lines: DataFrame, quarantine_at: str, records_at: str) -> DataFrame:
    """Move lines that are not JSON records to a side table and ingest the rest.

    Corrupt lines (neither blank nor a JSON object or array of objects) go unchanged to
    ``quarantine_at``; the remaining lines are parsed with the declared layout, labelled and written
    to ``records_at``. Returns the quarantined lines read back.
    """
    good = quarantine(lines.select("line_id", "source_path", "line"),
                      P.json_shape(F.col("line")) == "corrupt", quarantine_at, mode="overwrite")
    P.with_brand(P.parse_profile_lines(good)).write.mode("overwrite").parquet(records_at)
    return lines.sparkSession.read.parquet(quarantine_at)


def json_corrupt_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that are neither blank nor a JSON object or array of objects, unchanged.

    They are quarantined to a side table under the checkpoint folder while the other lines are
    ingested; the side table is returned.
    """
    base = scratch_folder(spark, "profile-ingest")
    return ingest_with_quarantine(_lines(spark, folder), f"{base}/quarantine", f"{base}/records")


def promote_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Custom attributes lifted to top-level columns of the same (case-sensitive) name."""
    recs = parsed_profiles(spark, folder)
    names = ["zip_code", "source_first", "source_recent", "email_permission_status"]
    return recs.select("external_id", *[F.col("custom_attributes").getField(n).alias(n) for n in names])


def promote_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Promoted attribute dates as UTC timestamps; a missing value becomes the epoch."""
    recs = parsed_profiles(spark, folder)
    ca = F.col("custom_attributes")
    return recs.select("external_id",
                       parse_iso_or_epoch(ca.getField("last_order_date")).alias("last_order_date"),
                       parse_iso_or_epoch(ca.getField("last_email_open_date")).alias("last_email_open_date"))


def reshaped_events(events: Column) -> Column:
    """custom_events as {name, first, last}: count dropped, order and NULL elements kept."""
    return F.transform(events, lambda e: F.when(e.isNotNull(), F.struct(
        e["name"].alias("name"), e["first"].alias("first"), e["last"].alias("last"))))


def aliases_json(aliases: Column) -> Column:
    """A non-empty alias list as a JSON array of {alias_label, alias_name}; otherwise NULL."""
    items = F.transform(aliases, lambda a: F.when(a.isNotNull(), F.struct(
        a["alias_label"].alias("alias_label"), a["alias_name"].alias("alias_name"))))
    return F.when(F.size(aliases) > 0, F.to_json(items, {"ignoreNullFields": "false"}))


def reshape_events(spark: SparkSession, folder: str) -> DataFrame:
    """Each record's custom events reshaped to {name, first, last}."""
    recs = parsed_profiles(spark, folder)
    return recs.select("external_id", reshaped_events(F.col("custom_events")).alias("custom_events"))


def route_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """Each record's non-empty alias list serialised to JSON text."""
    recs = parsed_profiles(spark, folder)
    return recs.select("external_id", aliases_json(F.col("user_aliases")).alias("user_aliases"))


def overflow_document(records: DataFrame, mapped: tuple[str, ...], promoted: tuple[str, ...]) -> Column:
    """JSON object of every non-NULL layout field that has no target column.

    ``custom_attributes`` is always written, as an object of its non-NULL members minus the
    ``promoted`` ones ({} when none); ``custom_events`` elements keep name, first and last.
    """
    ca_fields = [f.name for f in records.schema["custom_attributes"].dataType.fields]
    parts = []
    for name in P.PROFILE_FIELDS:
        if name in mapped:
            continue
        if name == "custom_attributes":
            ca = F.col("custom_attributes")
            parts.append(F.struct(*[ca.getField(m).alias(m) for m in ca_fields if m not in promoted])
                         .alias(name))
        elif name == "custom_events":
            parts.append(reshaped_events(F.col(name)).alias(name))
        else:
            parts.append(F.col(name))
    return F.to_json(F.struct(*parts))


def overflow_json(spark: SparkSession, folder: str) -> DataFrame:
    """external_id, email and the promoted zip code, with everything else in a JSON overflow."""
    recs = parsed_profiles(spark, folder)
    return recs.select("external_id", "email",
                       F.col("custom_attributes.zip_code").alias("zip_code"),
                       overflow_document(recs, ("external_id", "email"), ("zip_code",)).alias("data_json"))


def _elements(recs: DataFrame, array_col: str, *keep: str) -> DataFrame:
    """One row per non-NULL element ``e`` of an array column, with the ``keep`` columns."""
    return (recs.select(*keep, F.explode(array_col).alias("e"))
            .where(F.col("e").isNotNull()))


def campaign_engagement_flat(spark: SparkSession, folder: str) -> DataFrame:
    """One row per received campaign with its engagement flags."""
    rows = _elements(parsed_profiles(spark, folder, fields=("external_id", "campaigns_received")), "campaigns_received", "external_id")
    e = F.col("e")
    return rows.select("external_id", e["api_campaign_id"].alias("api_campaign_id"),
                       e["variation_name"].alias("variation_name"), e["converted"].alias("converted"),
                       e["in_control"].alias("in_control"), e["last_received"].alias("last_received"),
                       e["engaged"]["opened_email"].alias("opened_email"),
                       e["engaged"]["clicked_email"].alias("clicked_email"),
                       e["engaged"]["open_push"].alias("open_push"),
                       e["engaged"]["clicked_triggered_in_app_message"].alias("clicked_triggered_in_app_message"))


def campaign_conversion_by_variation(spark: SparkSession, folder: str) -> DataFrame:
    """Per campaign variation: receipts, conversions, opens, control group and profiles."""
    flat = campaign_engagement_flat(spark, folder)
    return (flat.groupBy("api_campaign_id", "variation_name")
            .agg(F.count(F.lit(1)).alias("n_received"),
                 F.count(F.when(F.col("converted"), 1)).alias("n_converted"),
                 F.count(F.when(F.col("opened_email"), 1)).alias("n_opened_email"),
                 F.count(F.when(F.col("in_control"), 1)).alias("n_in_control"),
                 F.count_distinct("external_id").alias("n_profiles")))


def campaign_reach_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Per campaign: a HyperLogLog estimate of distinct profiles that received it."""
    flat = campaign_engagement_flat(spark, folder).where(F.col("api_campaign_id").isNotNull())
    return (flat.groupBy("api_campaign_id")
            .agg(F.approx_count_distinct("external_id", SKETCH_RSD).cast("double").alias("approx_profiles")))


def canvas_steps_flat(spark: SparkSession, folder: str) -> DataFrame:
    """One row per canvas step received, inside each received canvas."""
    canvases = _elements(parsed_profiles(spark, folder, fields=("external_id", "canvases_received")), "canvases_received", "external_id")
    steps = (canvases.select("external_id", F.col("e").alias("c"), F.explode("e.steps_received").alias("s"))
             .where(F.col("s").isNotNull()))
    c, s = F.col("c"), F.col("s")
    return steps.select("external_id", c["api_canvas_id"].alias("api_canvas_id"),
                        c["name"].alias("canvas_name"), c["is_in_control"].alias("is_in_control"),
                        s["api_canvas_step_id"].alias("api_canvas_step_id"), s["name"].alias("step_name"),
                        s["last_received"].alias("last_received"))


def custom_events_flat(spark: SparkSession, folder: str) -> DataFrame:
    """One row per custom event element: name, count, first and last."""
    rows = _elements(parsed_profiles(spark, folder, fields=("external_id", "custom_events")), "custom_events", "external_id")
    e = F.col("e")
    return rows.select("external_id", e["name"].alias("name"), e["count"].alias("count"),
                       e["first"].alias("first"), e["last"].alias("last"))


def purchases_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Per purchased product: elements, summed counts and distinct buyers."""
    rows = _elements(parsed_profiles(spark, folder, fields=("external_id", "purchases")), "purchases", "external_id")
    return (rows.groupBy(F.col("e.name").alias("name"))
            .agg(F.count(F.lit(1)).alias("n_elements"), F.sum("e.count").alias("total_count"),
                 F.count_distinct("external_id").alias("n_profiles")))


def devices_flat(spark: SparkSession, folder: str) -> DataFrame:
    """One row per device of each record."""
    rows = _elements(parsed_profiles(spark, folder, fields=("external_id", "devices")), "devices", "external_id")
    e = F.col("e")
    return rows.select("external_id", *[e[n].alias(n) for n in
                                        ("device_id", "model", "os", "career", "ad_tracking_enabled", "idfa")])


def alias_identity_map(spark: SparkSession, folder: str) -> DataFrame:
    """(alias_label, alias_name, external_id) with the number of records holding it."""
    recs = parsed_profiles(spark, folder, fields=("external_id", "user_aliases")).where(F.col("external_id").isNotNull())
    rows = _elements(recs, "user_aliases", "external_id").where(F.col("e.alias_name").isNotNull())
    return (rows.groupBy(F.col("e.alias_label").alias("alias_label"), F.col("e.alias_name").alias("alias_name"),
                         "external_id")
            .agg(F.count(F.lit(1)).alias("n_records")))


def duplicate_profile_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Line texts delivered at least twice, with copies, files and the first line id.

    Lines are long JSON texts, so the first pass shuffles only a 256-bit digest per line to find
    digests seen twice; only lines with such a digest are then grouped by their exact text.
    """
    lines = _lines(spark, folder).where(~is_blank(F.col("line")))
    digest = F.sha2(F.col("line"), 256)
    repeated = (lines.select(digest.alias("_digest")).groupBy("_digest").count()
                .where(F.col("count") >= 2).select("_digest"))
    candidates = lines.withColumn("_digest", digest).join(repeated, "_digest", "left_semi")
    return (candidates.groupBy("line")
            .agg(F.count(F.lit(1)).alias("n_copies"), F.count_distinct("source_path").alias("n_files"),
                 F.min("line_id").alias("first_line_id"))
            .where(F.col("n_copies") >= 2))


def profiles_per_source_file(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest audit per export file: lines, blank lines, corrupt lines and parsed records."""
    lines = _lines(spark, folder)
    shape = P.json_shape(F.col("line"))
    n_elems = F.size(F.variant_get(F.try_parse_json(F.col("line")), "$", "array<variant>"))
    records = (F.when(shape == "object", F.lit(1)).when(shape == "object_array", n_elems)
               .otherwise(F.lit(0)))
    audited = lines.select("source_path", shape.alias("shape"), records.alias("n"))
    return (audited.groupBy("source_path")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.count(F.when(F.col("shape") == "blank", 1)).alias("n_blank"),
                 F.count(F.when(F.col("shape") == "corrupt", 1)).alias("n_corrupt"),
                 F.sum("n").cast("bigint").alias("n_records"))
            .select("source_path", label_by_rules(F.col("source_path")).alias("brand"),
                    "n_lines", "n_blank", "n_corrupt", "n_records"))


def profiles_by_brand_country(spark: SparkSession, folder: str) -> DataFrame:
    """Ingested profiles per (brand, country): records, distinct users and revenue."""
    recs = P.with_brand(parsed_profiles(spark, folder, fields=("external_id", "country", "total_revenue")))
    return (recs.groupBy("brand", "country")
            .agg(F.count(F.lit(1)).alias("n_records"), F.count_distinct("external_id").alias("n_users"),
                 F.sum("total_revenue").alias("revenue")))


def schema_drift_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Keys the declared layout does not know, top level and inside custom attributes."""
    objs = P.json_objects(_lines(spark, folder), keep=())
    return P.unknown_keys(objs, "obj").groupBy("key_path").agg(F.count(F.lit(1)).alias("n_records"))


def profile_type_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Per layout field and JSON type: records whose value the layout's type cannot hold."""
    objs = P.json_objects(_lines(spark, folder), keep=())
    return P.type_mismatches(objs, "obj").groupBy("field", "json_type").agg(F.count(F.lit(1)).alias("n_records"))


def current_profiles(spark: SparkSession, folder: str, fields: tuple[str, ...] | None = None) -> DataFrame:
    """One current profile per external id: the record of the latest export date wins."""
    recs = parsed_profiles(spark, folder, keep=("line_id", "source_path"), with_position=True, fields=fields)
    return P.latest_per_key(P.with_export_date(recs))


def profile_latest_merge(spark: SparkSession, folder: str) -> DataFrame:
    """The current-profile table in its compact view."""
    cur = current_profiles(spark, folder)
    return cur.select("external_id", "dt", "line_id", *P.profile_summary_columns(cur)[1:])


def usable_push_tokens() -> Column:
    """A profile's push tokens that take notifications."""
    return F.filter("push_tokens", lambda t: t.isNotNull() & (t["notifications_enabled"] == F.lit(True))
                    & t["token"].isNotNull() & (t["token"] != ""))


def push_reachable_users(spark: SparkSession, folder: str) -> DataFrame:
    """Current, installed profiles with at least one enabled push token, and how many."""
    cur = current_profiles(spark, folder, ("external_id", "uninstalled_at", "push_tokens")).where(F.col("uninstalled_at").isNull())
    counted = cur.select("external_id", F.size(usable_push_tokens()).cast("bigint").alias("n_tokens"))
    return counted.where(F.col("n_tokens") > 0)


def export_freshness_by_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed folder of the export: brand, latest export date, export days, files and lines.

    The feed folder is the part of the source path before its ``dt=YYYY-MM-DD`` folder; a feed
    whose latest date lags the others has stopped delivering.
    """
    lines = _lines(spark, folder)
    feed = F.regexp_extract(F.col("source_path"), r"^(.*)/dt=\d{4}-\d{2}-\d{2}/[^/]*$", 1)
    dt_text = F.regexp_extract(F.col("source_path"), r"/dt=(\d{4}-\d{2}-\d{2})/", 1)
    dated = lines.select(feed.alias("feed_path"), F.try_to_date(dt_text, "yyyy-MM-dd").alias("dt"), "source_path")
    return (dated.where(F.col("feed_path") != "")
            .groupBy("feed_path")
            .agg(F.max("dt").alias("latest_dt"), F.count_distinct("dt").alias("n_export_days"),
                 F.count_distinct("source_path").alias("n_files"), F.count(F.lit(1)).alias("n_lines"))
            .select("feed_path", label_by_rules(F.col("feed_path")).alias("brand"),
                    "latest_dt", "n_export_days", "n_files", "n_lines"))
