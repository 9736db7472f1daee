"""Customer reports: cohort retention, customer service metrics and identity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluicebox.analytics.records import VALID_RATING, latest_records
from sluicebox.functions.casts import MONEY_TOTAL_TYPE, sum_money, coalesce_zero
from sluicebox.functions.times import utc_week
from sluicebox.operators.frames import skew_safe_join
from sluicebox.operators.graphs import connected_components
from sluicebox.session import checkpoint


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute weekly retention for customer cohorts, keyed by week of first non-deleted order."""
    weekly_spend = (
        orders.filter("order_date IS NOT NULL")
        .groupBy("customer_id", utc_week("order_date").alias("week"))
        .agg(F.sum("total_amount").alias("spend"))
    )
    # Both windows run after an aggregation, so each partition has at most one row per week.
    customer_window = Window.partitionBy("customer_id")
    cohort_window = Window.partitionBy("cohort_week")
    return (
        weekly_spend.withColumn("cohort_week", F.min("week").over(customer_window))
        .groupBy(
            "cohort_week",
            F.expr("int(datediff(week, cohort_week) div 7) AS week_number"),
        )
        .agg(
            F.count("*").alias("active_customers"), sum_money("spend").alias("revenue")
        )
        # Every member orders in week 0, so the maximum weekly active count is the cohort size.
        .withColumn("cohort_size", F.max("active_customers").over(cohort_window))
        .selectExpr(
            "cohort_week",
            "week_number",
            "cohort_size",
            "active_customers",
            "active_customers / cohort_size AS retention",
            "revenue",
        )
    )


def service_summary(
    tickets: DataFrame, feedback: DataFrame, orders: DataFrame
) -> DataFrame:
    """Summarize tickets, feedback and non-deleted order spend per customer who made contact."""
    ticket_stats = (
        latest_records(tickets, "ticket_id")
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("ticket_count"),
            F.expr("count_if(NOT status <=> 'RESOLVED') AS unresolved_count"),
        )
    )
    feedback_stats = (
        latest_records(feedback, "feedback_id")
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("feedback_count"),
            F.expr(f"avg(if({VALID_RATING}, rating, NULL)) AS avg_rating"),
        )
    )
    customer_spend = orders.groupBy("customer_id").agg(
        F.sum("total_amount").alias("total_spend")
    )
    return (
        ticket_stats.join(feedback_stats, "customer_id", "full")
        .filter("customer_id IS NOT NULL")
        .fillna(0, ["ticket_count", "unresolved_count", "feedback_count"])
        .join(customer_spend, "customer_id", "left")
        .withColumn("total_spend", coalesce_zero("total_spend", MONEY_TOTAL_TYPE))
    )


def identity_clusters(changes: DataFrame) -> DataFrame:
    """Cluster accounts that are transitively linked by any current or past email or phone number.

    Emails are lowercased and phone numbers reduced to digits before matching. The cluster id is its
    smallest customer id. Accounts sharing a contact get an edge only to the smallest id among them,
    so the edge count stays linear even for a placeholder shared by a million accounts.
    """
    accounts = changes.filter("NOT is_deleted")
    contacts = checkpoint(
        accounts.selectExpr(
            "customer_id",
            """stack(2, 'email', lower(email), 'phone', regexp_replace(phone, '[^0-9]', ''))
               AS (kind, contact)""",
        ).distinct()
    )
    shared_contacts = (
        contacts.filter("contact <> ''")
        .groupBy("kind", "contact")
        .agg(F.min("customer_id").alias("first_holder"), F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    edges = skew_safe_join(contacts, shared_contacts, ["kind", "contact"]).select(
        "customer_id", "first_holder"
    )
    components = connected_components(edges).toDF("customer_id", "cluster_id")
    cluster_sizes = components.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_size")
    )
    return (
        contacts.select("customer_id")
        .distinct()
        .join(
            skew_safe_join(components, cluster_sizes, ["cluster_id"]),
            "customer_id",
            "left",
        )
        .selectExpr(
            "customer_id",
            "coalesce(cluster_id, customer_id) AS cluster_id",
            "coalesce(cluster_size, 1) AS cluster_size",
        )
    )
