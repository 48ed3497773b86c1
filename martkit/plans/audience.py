"""Marketing audiences: whom a restaurant's campaigns can reach, and who was subscribed when."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.plans import profile_reports, reach, reach_reports
from martkit.plans.identity import comparable_email
from martkit.sources import profiles as P
from martkit.sources.tables import SourceTables

#: Email subscription states that allow mail.
MAIL_ALLOWED = ("subscribed", "opted_in")


def campaign_audience(spark: SparkSession, folder: str, as_of: str = reach_reports.REPORT_AS_OF) -> DataFrame:
    """Per restaurant, the current profiles of deliverable active diners who may be contacted.

    A diner's profiles are those with the login's email, ignoring case and surrounding blanks. One row
    per distinct (restaurant_id, diner_id, external_id), with by_email and by_push, of which one is true.
    """
    current = profile_reports.current_profiles(spark, folder, ("external_id", "email", "email_subscribe", "uninstalled_at", "push_tokens"))
    by_push = F.col("uninstalled_at").isNull() & F.coalesce(F.size(profile_reports.usable_push_tokens()) > 0, F.lit(False))
    contacts = current.select(comparable_email(F.col("email")).alias("email"), "external_id",
                              F.coalesce(F.col("email_subscribe").isin(*MAIL_ALLOWED), F.lit(False)).alias("by_email"), by_push.alias("by_push"))
    tables = SourceTables(spark, folder)
    logins = tables.login_user.select(F.col("login_user_id").alias("diner_id"), comparable_email(F.col("email")).alias("email"))
    reached = logins.join(contacts.where("email IS NOT NULL AND (by_email OR by_push)"), "email").drop("email")
    # only diners with a profile that may be contacted go into the spatial join
    tables.login_user = tables.login_user.join(reached, F.col("login_user_id") == F.col("diner_id"), "left_semi")
    pairs = reach.delivery_reach(tables, as_of).distinct()
    return pairs.join(reached, "diner_id").select("restaurant_id", "diner_id", "external_id", "by_email", "by_push")


def subscription_history(spark: SparkSession, folder: str) -> DataFrame:
    """The periods in which each profile's email and push subscription stayed the same.

    Of several records of one export date the last counts. A period runs until the state next differs;
    dates without a record of the profile end nothing, and null is a state like any other. Columns:
    external_id, valid_from, valid_to (null for the last period), email_subscribe, push_subscribe,
    n_exports (dates with a record in the period).
    """
    records = profile_reports.parsed_profiles(spark, folder, keep=("line_id", "source_path"), with_position=True,
                                              fields=("external_id", "email_subscribe", "push_subscribe"))
    dated = P.with_export_date(records).where("external_id IS NOT NULL AND dt IS NOT NULL")
    # one row a profile and date: a profile's window holds no more rows than there are export dates
    daily = dated.groupBy("external_id", "dt").agg(
        F.max_by(F.struct("email_subscribe", "push_subscribe"), F.struct("line_id", "record_pos")).alias("state"))
    in_order = Window.partitionBy("external_id").orderBy("dt")
    previous = F.lag(F.struct("state")).over(in_order)
    starts = daily.withColumn("_starts", previous.isNull() | ~previous["state"].eqNullSafe(F.col("state")))
    periods = (starts.withColumn("_period", F.sum(F.col("_starts").cast("int")).over(in_order)).groupBy("external_id", "_period")
               .agg(F.min("dt").alias("valid_from"), F.first("state").alias("state"), F.count("*").alias("n_exports")))
    return periods.select("external_id", "valid_from", F.lead("valid_from").over(Window.partitionBy("external_id").orderBy("valid_from")).alias("valid_to"),
                          "state.email_subscribe", "state.push_subscribe", "n_exports")
