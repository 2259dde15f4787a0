"""Join coverage audits for scores and customers: unmatched keys and fan-out.

Each side is aggregated to one row per email before joining, so high-volume accounts do not skew
the joins.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from scorewire.functions.text import loose_email
from scorewire.functions.times import add_duration
from scorewire.operators.rows import drop_nulls
from scorewire.records.changes import parse_profiles
from scorewire.records.risk import customer_scores, readings
from scorewire.sources.archive import CHANGE_TOPIC, CUSTOMER_EXPORT, RISK_TOPIC
from scorewire.storage.scratch import materialize


def compute_join_fanout(scores: DataFrame, profiles: DataFrame) -> DataFrame:
    """Count the messages on each side of the risk join and the resulting rows, per email."""
    score_counts = scores.groupBy(col("customer").alias("email")).agg(
        count("*").alias("risk_messages")
    )
    profile_counts = profiles.groupBy("email").agg(
        count("*").alias("profiles"), count_distinct("birthYear").alias("birth_years")
    )
    return (
        score_counts.join(profile_counts, "email", "full")
        .fillna(0)
        .withColumn("joined_rows", col("risk_messages") * col("profiles"))
    )


def join_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the size of the risk join and find customers with fan-out or conflicting profiles.

    Returns one row per email on either topic, with counts of its `risk_messages`, `profiles` and
    distinct `birth_years`, and the `joined_rows` it contributes.
    """
    return compute_join_fanout(
        customer_scores(RISK_TOPIC.read(spark, data_dir)),
        parse_profiles(CHANGE_TOPIC.read(spark, data_dir)),
    )


def find_unmatched_customers(
    scores: DataFrame, profiles: DataFrame, customer_export: DataFrame
) -> DataFrame:
    """Return scored customers that have no profile, with two columns to help reconcile them.

    `near_email` is the smallest profile email that differs only in case and surrounding spaces.
    `in_export` indicates whether the customer appears in the customer export.
    """
    profile_emails = materialize(profiles.select("email").distinct())
    normalized_emails = profile_emails.groupBy(
        loose_email(col("email")).alias("spelling")
    ).agg(F.min("email").alias("near_email"))
    exported = customer_export.select(
        col("email").alias("customer"), lit(True).alias("in_export")
    )
    return (
        scores.groupBy("customer")
        .agg(count("*").alias("messages"), F.max("msg_ts").alias("last_ts"))
        .join(profile_emails, col("customer") == col("email"), "left_anti")
        .join(exported.distinct(), "customer", "left")
        .join(
            normalized_emails, loose_email(col("customer")) == col("spelling"), "left"
        )
        .select("customer", "messages", "last_ts", "near_email", "in_export")
        .fillna(False)
    )


def risk_unmatched_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the customers whose scores the risk join drops, with possible profile matches.

    Returns one row per scored customer without a profile: message count, last arrival time, a
    `near_email` that differs only in case and surrounding spaces, and an `in_export` flag.
    """
    return find_unmatched_customers(
        customer_scores(RISK_TOPIC.read(spark, data_dir)),
        parse_profiles(CHANGE_TOPIC.read(spark, data_dir)),
        CUSTOMER_EXPORT.read(spark, data_dir),
    )


def find_overdue_customers(
    risk_messages: DataFrame, customers: DataFrame, max_age: timedelta
) -> DataFrame:
    """Return customers whose last reading arrived over `max_age` before the topic's last message.

    Customers with no readings are also considered overdue.
    """
    reading_stats = (
        readings(risk_messages)
        .groupBy(col("customer").alias("email"))
        .agg(F.max("msg_ts").alias("last_ts"), count("*").alias("readings"))
    )
    cutoff = risk_messages.agg(add_duration(F.max("msg_ts"), -max_age)).scalar()
    return (
        drop_nulls(customers.select("email"), "email")
        .distinct()
        .join(reading_stats, "email", "left")
        .filter(col("last_ts").isNull() | (col("last_ts") < cutoff))
        .fillna(0, "readings")
    )


def customers_overdue(spark: SparkSession, data_dir: str, days: int = 14) -> DataFrame:
    """List the customers who should be reminded to get a new score.

    Returns one row per profile or export email that has no readings, or whose last reading arrived
    more than `days` before the topic's last message, with its `last_ts` and `readings` count.
    """
    profile_emails = parse_profiles(CHANGE_TOPIC.read(spark, data_dir)).select("email")
    customers = profile_emails.unionByName(
        CUSTOMER_EXPORT.read(spark, data_dir).select("email")
    )
    return find_overdue_customers(
        RISK_TOPIC.read(spark, data_dir), customers, timedelta(days=days)
    )
