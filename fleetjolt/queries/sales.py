"""Queries for order, revenue and customer analytics."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fleetjolt.jobs import analyses
from fleetjolt.plans import clustering, sales
from fleetjolt.queries.inputs import create_run_store, load_tables

AS_OF = datetime(2002, 1, 1)
"""Reference timestamp for computing customer recency."""


def _load_sales_tables(spark: SparkSession, folder: str) -> list[DataFrame]:
    return load_tables(spark, folder, "lineitem", "orders", "part")


def orders_with_products(spark: SparkSession, folder: str) -> DataFrame:
    """Join line items to orders and products, adding amount and calendar columns."""
    return sales.priced_lines(*_load_sales_tables(spark, folder))


def monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate quantity sold and revenue by month."""
    return sales.compute_monthly_sales(
        sales.compute_order_totals(*_load_sales_tables(spark, folder))
    )


def customer_rfm(spark: SparkSession, folder: str) -> DataFrame:
    """Compute recency, frequency and monetary value (RFM) for each customer."""
    return sales.customer_values(
        sales.compute_order_totals(*_load_sales_tables(spark, folder)), AS_OF
    ).drop("quantity")


def repurchase_cycle(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the number of days between each customer's consecutive orders."""
    return sales.repurchase_gaps(
        sales.compute_order_totals(*_load_sales_tables(spark, folder))
    )


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster customers into four segments by their RFM metrics."""
    return clustering.customer_segments(customer_rfm(spark, folder))


def sales_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full sales analysis, write its tables and return a summary of monthly and customer metrics."""
    return analyses.analyse_sales(
        create_run_store(spark, "sales"), *_load_sales_tables(spark, folder), AS_OF
    )
