"""Delivery reach: which recently active diners each eligible restaurant can deliver to.

The job has two sides that meet in a point-in-polygon join within the same metro:

* zones: delivery-zone polygons of live, non-test restaurants in allowed package states, with the
  restaurant's metro (:func:`eligible_zones`);
* points: the last known address of every diner whose latest order falls inside the lookback
  window, with the address's metro (:func:`active_diners`).

Every function takes the source DataFrames and returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martkit.functions.text import decimal_or_null
from martkit.operators.spatial import Coverage, points_in_polygons, polygon_coverage
from martkit.sources.tables import SourceTables

# Package states whose restaurants take delivery orders.
ALLOWED_PACKAGE_STATES = (2, 3, 4, 5)
DEFAULT_LOOKBACK_DAYS = 380


def as_of_literal(as_of: dt.datetime | str):
    """A local wall-clock literal of the same type as the order times (timestamp without zone)."""
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of)
    return F.lit(as_of.replace(tzinfo=None)).cast("timestamp_ntz")


def eligible_zones(restaurant: DataFrame, geom: DataFrame, postal_code_dim: DataFrame,
                   metros: Sequence[str] | None = None,
                   package_states: Sequence[int] = ALLOWED_PACKAGE_STATES) -> DataFrame:
    """Distinct (restaurant_id, wkt, cbsa_name) of zones that may receive diners.

    A NULL test flag excludes the restaurant, like ``<> TRUE`` in SQL. Only text starting with
    'POLYGON' is kept (case-sensitive), so MULTIPOLYGON and points are out; malformed polygons are
    kept here and contain nothing in the spatial join.
    """
    rest = (restaurant.where((F.col("test_restaurant") == F.lit(False))
                             & F.col("package_state_type_id").isin(list(package_states)))
            .select("cust_id", "zip"))
    zones = geom.where(F.col("g").startswith("POLYGON")).select("cust_id", "g")
    postal = postal_code_dim.where(F.col("cbsa_name").isNotNull()).select("postal_code", "cbsa_name")
    if metros is not None:
        postal = postal.where(F.col("cbsa_name").isin(list(metros)))
    joined = (zones.join(rest, "cust_id")
              .join(postal, F.col("zip") == F.col("postal_code")))
    return (joined.select(F.col("cust_id").alias("restaurant_id"), F.col("g").alias("wkt"), "cbsa_name")
            .distinct())


def recent_emails(diner_order_agg: DataFrame, as_of: dt.datetime | str,
                  lookback_days: int = DEFAULT_LOOKBACK_DAYS, with_last_order: bool = False) -> DataFrame:
    """Emails whose latest order time is at or after ``as_of - lookback_days``.

    "max(time) >= cutoff" holds exactly when some row is at or after the cutoff, so the filter goes
    into the Parquet scan and only qualifying rows are aggregated (with a map-side partial
    aggregate, which also absorbs an email that holds a large share of all rows). With
    ``with_last_order`` the email's latest order time comes along as ``last_order_date``.
    """
    cutoff = as_of_literal(as_of) - F.make_dt_interval(F.lit(lookback_days))
    recent = diner_order_agg.where(F.col("last_order_date_ct") >= cutoff)
    if with_last_order:
        return (recent.groupBy(F.col("diner_email").alias("email"))
                .agg(F.max("last_order_date_ct").alias("last_order_date")))
    return recent.select(F.col("diner_email").alias("email")).distinct()


def active_diners(diner_order_agg: DataFrame, diner_last_address: DataFrame, login_user: DataFrame,
                  postal_code_dim: DataFrame, as_of: dt.datetime | str,
                  lookback_days: int = DEFAULT_LOOKBACK_DAYS,
                  metros: Sequence[str] | None = None, with_last_order: bool = False) -> DataFrame:
    """(diner_id, lat, lon, cbsa_name) of recently active diners, one row per joined combination.

    Emails match exactly. Coordinates must be non-NULL text and are then read as doubles, blanks
    allowed; other text becomes NULL. Repeated address rows and logins sharing an email repeat.
    With ``with_last_order`` each row also carries its email's ``last_order_date``.
    """
    emails = recent_emails(diner_order_agg, as_of, lookback_days, with_last_order)
    logins = login_user.select("login_user_id", "email")
    logins = logins.join(emails, "email", "inner" if with_last_order else "left_semi")
    postal = postal_code_dim.where(F.col("cbsa_name").isNotNull()).select("postal_code", "cbsa_name")
    if metros is not None:
        postal = postal.where(F.col("cbsa_name").isin(list(metros)))
    addresses = diner_last_address.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    joined = (addresses.join(logins, F.col("diner_id") == F.col("login_user_id"))
              .join(postal, F.col("zip") == F.col("postal_code")))
    extra = ["last_order_date"] if with_last_order else []
    return joined.select("diner_id", decimal_or_null(F.col("lat")).alias("lat"),
                         decimal_or_null(F.col("lon")).alias("lon"), "cbsa_name", *extra)


def matched_diners(zones: DataFrame, diners: DataFrame, cell_size: float | None = None,
                   keep: Sequence[str] | None = None) -> DataFrame:
    """Every diner row joined to every zone row of its metro that contains it, with all columns or those in ``keep``."""
    return points_in_polygons(diners, zones, x="lon", y="lat", wkt="wkt", on=["cbsa_name"],
                              cell_size=cell_size, keep=keep)


def delivery_coverage(zones: DataFrame, diners: DataFrame) -> Coverage:
    """The pairs of :func:`matched_diners` for reports that only count or look for them."""
    return polygon_coverage(diners, zones, x="lon", y="lat", wkt="wkt", on=["cbsa_name"])


def delivery_pairs(zones: DataFrame, diners: DataFrame, cell_size: float | None = None) -> DataFrame:
    """(diner_id, restaurant_id) for each diner row inside each zone row of the same metro."""
    matched = matched_diners(zones, diners, cell_size, keep=["diner_id", "restaurant_id"])
    return matched.select(F.col("diner_id").cast("bigint"), F.col("restaurant_id").cast("bigint"))


def repeatable_pairs(zones: DataFrame, diners: DataFrame) -> DataFrame:
    """:func:`delivery_pairs` with ``repeatable``: whether the pair could occur more than once.

    Only a diner with several rows or a restaurant with several zones repeats a pair. All other pairs are
    distinct as they are, so reports on distinct pairs need to shuffle and compare only the repeatable ones.
    """
    def several(key: str) -> Column:
        return F.count(F.lit(1)).over(Window.partitionBy(key)) > 1
    matched = matched_diners(zones.withColumn("_zones", several("restaurant_id")), diners.withColumn("_rows", several("diner_id")),
                             keep=["diner_id", "_rows", "restaurant_id", "_zones"])
    return matched.select(F.col("diner_id").cast("bigint"), F.col("restaurant_id").cast("bigint"),
                          (F.col("_zones") | F.col("_rows")).alias("repeatable"))


def distinct_partners(column: str) -> Column:
    """Aggregate over :func:`repeatable_pairs`: the number of distinct values of one side."""
    return F.count(F.when(~F.col("repeatable"), 1)) + F.count_distinct(F.when(F.col("repeatable"), F.col(column)))


def delivery_reach(tables: SourceTables, as_of: dt.datetime | str,
                   lookback_days: int = DEFAULT_LOOKBACK_DAYS,
                   metros: Sequence[str] | None = None,
                   cell_size: float | None = None) -> DataFrame:
    """The reach job end to end over the six source tables of ``tables``."""
    zones = eligible_zones(tables.restaurant, tables.geom, tables.postal_code_dim, metros)
    diners = active_diners(tables.diner_order_agg, tables.diner_last_address, tables.login_user,
                           tables.postal_code_dim, as_of, lookback_days, metros)
    return delivery_pairs(zones, diners, cell_size)
