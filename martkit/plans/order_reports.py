"""Reports over per-diner order aggregates and login accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions.text import strip_blanks
from martkit.plans.reach_reports import REPORT_AS_OF
from martkit.sources.tables import SourceTables

# Quantiles of the order-count report and the sketch accuracy (rank error about n / accuracy).
QUANTILES = (0.5, 0.9, 0.99)
QUANTILE_ACCURACY = 10000


def order_recency_histogram(spark: SparkSession, folder: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Diner emails bucketed by whole days from their latest order to ``as_of``."""
    doa = SourceTables(spark, folder).diner_order_agg.where(F.col("diner_email").isNotNull())
    last = doa.groupBy("diner_email").agg(F.max("last_order_date_ct").alias("last"))
    as_of_lit = F.lit(as_of).cast("timestamp_ntz")
    days = F.timestamp_diff("DAY", F.col("last"), as_of_lit)
    bucket = (F.when(F.col("last").isNull(), "never")
              .when(F.col("last") > as_of_lit, "future")
              .when(days <= 30, "0-30").when(days <= 90, "31-90").when(days <= 380, "91-380")
              .otherwise("381+"))
    return last.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("n_emails"))


def orders_by_brand_month(spark: SparkSession, folder: str) -> DataFrame:
    """Order rows, orders and ordering emails per brand and month of the last order."""
    doa = SourceTables(spark, folder).diner_order_agg.where(F.col("last_order_date_ct").isNotNull())
    month = F.trunc(F.to_date("last_order_date_ct"), "month")
    return (doa.groupBy("brand", month.alias("month"))
            .agg(F.count(F.lit(1)).alias("n_rows"), F.sum("order_count").cast("bigint").alias("orders"),
                 F.count_distinct("diner_email").alias("n_emails")))


def order_count_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of per-row order counts per brand."""
    doa = SourceTables(spark, folder).diner_order_agg
    q = F.percentile_approx("order_count", list(QUANTILES), QUANTILE_ACCURACY)
    return (doa.groupBy("brand").agg(q.alias("q"))
            .select("brand", *[F.col("q")[i].cast("bigint").alias(name)
                               for i, name in enumerate(("p50", "p90", "p99"))]))


def snapshot_partition_values(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct brand values a brand-partitioned run of the order aggregates creates."""
    return SourceTables(spark, folder).diner_order_agg.select("brand").distinct()


def login_email_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised emails shared by at least two login accounts, with their raw spellings."""
    lu = SourceTables(spark, folder).login_user.where(F.col("email").isNotNull())
    norm = F.lower(strip_blanks(F.col("email")))
    return (lu.groupBy(norm.alias("email_norm"))
            .agg(F.count_distinct("login_user_id").alias("n_logins"),
                 F.count_distinct("email").alias("n_spellings"))
            .where(F.col("n_logins") >= 2))


def active_emails_by_brand(spark: SparkSession, folder: str, as_of: str = REPORT_AS_OF,
                           lookback_days: int = 380) -> DataFrame:
    """Per order brand: emails with an order inside the activity window, and those rows' orders.

    The window is the reach job's (``as_of`` minus ``lookback_days``, no upper bound), so the
    figures size brand campaigns over the same audience.
    """
    doa = SourceTables(spark, folder).diner_order_agg
    cutoff = F.lit(as_of).cast("timestamp_ntz") - F.make_dt_interval(F.lit(lookback_days))
    recent = doa.where(F.col("last_order_date_ct") >= cutoff)
    return (recent.groupBy("brand")
            .agg(F.count_distinct("diner_email").alias("n_active_emails"),
                 F.sum("order_count").cast("bigint").alias("n_orders")))
