"""Identity resolution: group the emails that belong to the same person."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, nullif, posexplode, zeroifnull

from scorewire.functions.text import loose_email
from scorewire.operators.components import (
    build_edges_from_shared_keys,
    find_connected_components,
)
from scorewire.operators.joins import lookup_join
from scorewire.operators.rows import drop_nulls
from scorewire.records.changes import parse_profiles
from scorewire.schemas import CONTACT_SCHEMA
from scorewire.sources.archive import CHANGE_TOPIC
from scorewire.storage.scratch import materialize


def resolve_identities(contacts: DataFrame) -> DataFrame:
    """Return each distinct `email` with its identity group's minimum email and size.

    Two emails are linked if they differ only in case and surrounding spaces, or ever shared a
    non-empty `phone`. Each group is a connected component of these links, with no depth limit.
    """
    contacts = materialize(contacts.select("email", "phone").distinct())
    match_keys = array(loose_email(col("email")), nullif("phone", lit("")))
    email_keys = drop_nulls(
        contacts.select("email", posexplode(match_keys).alias("kind", "trait")), "trait"
    )
    components = find_connected_components(
        build_edges_from_shared_keys(email_keys, "email", ["kind", "trait"])
    )
    components = components.toDF("email", "group_email")

    email_groups = (
        contacts.select("email", col("email").alias("group_email"))
        .unionByName(components)
        .groupBy("email")
        .agg(F.min("group_email").alias("group_email"))
    )
    member_counts = components.groupBy("group_email").agg(count("*").alias("others"))
    return lookup_join(
        email_groups, member_counts, ["group_email"], ["email"], "left"
    ).select("email", "group_email", (zeroifnull("others") + 1).alias("group_size"))


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find emails that likely belong to one person, whose score history is split across them.

    Returns one row per distinct profile email, with its group's minimum email as `group_email` and
    the `group_size`. An unlinked email forms a group of size 1.
    """
    return resolve_identities(
        parse_profiles(CHANGE_TOPIC.read(spark, data_dir), CONTACT_SCHEMA)
    )
