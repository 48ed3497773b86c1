"""Which login accounts and marketing profiles belong to one person."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions.text import strip_blanks
from martkit.operators.components import connected_components
from martkit.plans.profile_reports import parsed_profiles
from martkit.sources.tables import SourceTables

#: Profiles of load tests, and emails that unrelated people share.
TEST_PROFILES = ("qa-load-test-0001",)
SHARED_EMAILS = ("guest@checkout.invalid",)


def comparable_email(email: Column, shared: Sequence[str] = ()) -> Column:
    """An email without case and surrounding blanks; null if it is blank or shared by unrelated people."""
    plain = F.lower(strip_blanks(email))
    return F.when((plain != "") & ~plain.isin(list(shared)), plain)


def persons(members: DataFrame, links: DataFrame) -> DataFrame:
    """Groups members (source, id) that share a link value, over any number of steps.

    ``links`` holds (source, id, value) with a non-null text value; a value links all its members. Each
    value is a node of the graph beside the members, so a value that many share costs one edge a member
    and never a pair. One row per member: source, id, person_id (the smallest 'source:id' text of the
    person's members, by code point) and n_members.
    """
    name = F.concat_ws(":", "source", "id")
    # link values begin with the last code point, so the smallest node of a component is a member
    edges = links.select(name.alias("a"), F.concat(F.lit("\U0010ffff"), "value").alias("b"))
    alone = members.select(name.alias("a"), name.alias("b"))
    found = connected_components(edges.union(alone)).where(~F.col("node").startswith("\U0010ffff"))
    sizes = found.groupBy("component").agg(F.count("*").alias("n_members"))
    at = F.instr("node", ":")
    return (found.join(sizes, "component")
            .select(F.substring("node", F.lit(1), at - 1).alias("source"), F.substring("node", at + 1, F.length("node")).alias("id"),
                    F.col("component").alias("person_id"), "n_members"))


def person_identity(spark: SparkSession, folder: str, test_profiles: Sequence[str] = TEST_PROFILES,
                    shared_emails: Sequence[str] = SHARED_EMAILS) -> DataFrame:
    """Each login account and marketing profile with the person it belongs to.

    Accounts and profiles that share an email belong together, as do profiles that share an alias; a
    profile has the emails and aliases of all its records. Columns: source ('login' or 'profile'), id,
    person_id, n_members.
    """
    logins = SourceTables(spark, folder).login_user.select(
        F.lit("login").alias("source"), F.col("login_user_id").cast("string").alias("id"), "email")
    records = parsed_profiles(spark, folder, keep=(), fields=("external_id", "email", "user_aliases"))
    records = records.where(F.col("external_id").isNotNull() & ~F.col("external_id").isin(list(test_profiles)))
    records = records.select(F.lit("profile").alias("source"), F.col("external_id").alias("id"), "email", "user_aliases")
    emails = logins.union(records.select("source", "id", "email")).select(
        "source", "id", F.concat(F.lit("email:"), comparable_email(F.col("email"), shared_emails)).alias("value"))
    aliases = records.select("source", "id", F.explode("user_aliases").alias("alias")).where(
        "alias.alias_label IS NOT NULL AND alias.alias_name IS NOT NULL").select(
        "source", "id", F.concat(F.lit("alias:"), F.to_json(F.array("alias.alias_label", "alias.alias_name"))).alias("value"))
    links = emails.where("value IS NOT NULL").union(aliases).distinct()
    return persons(logins.select("source", "id").union(records.select("source", "id")).distinct(), links)
