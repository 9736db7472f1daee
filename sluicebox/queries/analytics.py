"""Business reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluicebox.analytics import (
    customers,
    marketing,
    orders,
    payments,
    products,
    shipping,
    traffic,
)
from sluicebox.queries.layers import open_layers


def order_payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each order's total with the sum of its items and the amount paid."""
    read_live = open_layers(spark, data_dir).live
    return payments.reconcile_order_totals(
        read_live("orders"), read_live("order_items"), read_live("payments")
    )


def gateway_payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the gateway logs with the payment records in the database."""
    layers = open_layers(spark, data_dir)
    gateway_logs = layers.silver("payment_gateway_logs")
    return payments.reconcile_gateway(layers.live("payments"), gateway_logs)


def orders_with_customer_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order to the customer's address as of the time the order was placed."""
    layers = open_layers(spark, data_dir)
    return orders.attach_customer_versions(
        layers.live("orders"), layers.gold("dim_customer")
    )


def order_status_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders in each status at the end of each day."""
    return orders.status_backlog(open_layers(spark, data_dir).silver("orders"))


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise order status transitions and their durations."""
    return orders.status_transitions(open_layers(spark, data_dir).silver("orders"))


def catalog_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the products added, removed or changed in each full catalog snapshot."""
    return products.catalog_changes(
        open_layers(spark, data_dir).silver("product_catalog")
    )


def category_vendor_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales by category and vendor, with subtotals, shares and ranks."""
    layers = open_layers(spark, data_dir)
    return products.sales_rollup(layers.live("order_items"), layers.gold("dim_product"))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs bought in the same order, with their confidence and lift."""
    return products.bought_together(open_layers(spark, data_dir).live("order_items"))


def inventory_days_of_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many days each product's stock will last at its recent sales rate."""
    layers = open_layers(spark, data_dir)
    inventory = layers.gold("inventory_alert_summary")
    return products.days_of_cover(inventory, layers.live("order_items"))


def product_returns_and_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise sales, returns, refunds and review ratings per product."""
    layers = open_layers(spark, data_dir)
    return products.returns_and_ratings(
        layers.live("order_items"),
        layers.bronze("return_requests"),
        layers.bronze("product_reviews_api"),
    )


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention by week for each weekly cohort of first-time buyers."""
    return customers.cohort_retention(open_layers(spark, data_dir).live("orders"))


def customer_service_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise tickets, feedback and spend to identify dissatisfied high-value customers."""
    layers = open_layers(spark, data_dir)
    return customers.service_summary(
        layers.bronze("support_tickets_api"),
        layers.bronze("customer_feedback"),
        layers.live("orders"),
    )


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts linked, directly or transitively, by a shared email or phone."""
    return customers.identity_clusters(open_layers(spark, data_dir).silver("customers"))


def campaign_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the orders placed in each campaign's target city during the campaign."""
    layers = open_layers(spark, data_dir)
    campaigns = layers.bronze("marketing_campaigns")
    return marketing.sales_during_campaigns(campaigns, layers.live("orders"))


def carrier_delivery_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise shipments, deliveries and delivery times per carrier and month."""
    return shipping.delivery_performance(
        open_layers(spark, data_dir).bronze("shipments_api")
    )


def clickstream_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily session funnel from product view to cart, checkout and order."""
    layers = open_layers(spark, data_dir)
    return traffic.build_conversion_funnel(
        layers.silver("clickstream_logs"), layers.silver("app_events_logs")
    )


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active users."""
    return traffic.estimate_active_users(
        open_layers(spark, data_dir).silver("clickstream_logs")
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users and products in at least 1% of clickstream rows, with estimated counts."""
    clicks = open_layers(spark, data_dir).silver("clickstream_logs")
    return traffic.estimate_hot_keys(clicks, ("user_id", "product_id"))
