"""Sales analyses: priced order lines, monthly totals, customer value and repurchase cycles.

NaN quantities and prices are treated as null. Sums ignore nulls and default to 0.
"""

from datetime import datetime

from pyspark.sql import DataFrame

from fleetjolt.functions.sql import columns
from fleetjolt.functions.times import timestamp_literal, whole_days_between, year_month
from fleetjolt.operators.ordered import with_previous

_AMOUNT = "nanvl(l_quantity * p_retailprice, NULL)"
_ORDER_SUMS = {"quantity": "sum(nanvl(l_quantity, NULL))", "amount": f"sum({_AMOUNT})"}


def _total(expr: str) -> str:
    return f"coalesce(sum({expr}), 0)"


def _round_to_cents(amount: str) -> str:
    """Round half to even, first removing floating-point error that could affect an exact tie."""
    return f"bround(round({amount}, 6), 2)"


def _with_prices(lines_df: DataFrame, products_df: DataFrame) -> DataFrame:
    return lines_df.join(
        products_df.withColumnRenamed("p_partkey", "l_partkey"), "l_partkey"
    )


def priced_lines(
    lines_df: DataFrame, orders_df: DataFrame, products_df: DataFrame
) -> DataFrame:
    """Inner join order lines to orders and products, adding the list-price amount and order month."""
    return (
        _with_prices(lines_df, products_df)
        .join(orders_df.withColumnRenamed("o_orderkey", "l_orderkey"), "l_orderkey")
        .selectExpr(
            "l_orderkey",
            "l_partkey",
            "o_custkey",
            "p_name",
            "l_quantity",
            "p_retailprice",
            f"{_AMOUNT} AS amount",
            "year(o_orderdate) AS order_year",
            "month(o_orderdate) AS order_month",
            f"{year_month('o_orderdate')} AS year_month",
        )
    )


def compute_order_totals(
    lines_df: DataFrame, orders_df: DataFrame, products_df: DataFrame
) -> DataFrame:
    """Return the total ``quantity`` and ``amount`` for each order that has a date and priced lines.

    Lines are aggregated before the join to orders, so that join is one-to-one.
    """
    totals_df = (
        _with_prices(lines_df, products_df)
        .groupBy("l_orderkey")
        .agg(*columns(**_ORDER_SUMS))
    )
    return orders_df.filter("o_orderdate IS NOT NULL").join(
        totals_df.withColumnRenamed("l_orderkey", "o_orderkey"), "o_orderkey"
    )


def compute_monthly_sales(totals_df: DataFrame) -> DataFrame:
    """Aggregate sales volume and revenue by month."""
    return totals_df.groupBy(*columns(year_month=year_month("o_orderdate"))).agg(
        *columns(volume=_total("quantity"), revenue=_round_to_cents(_total("amount")))
    )


def customer_values(totals_df: DataFrame, as_of: datetime) -> DataFrame:
    """Compute each customer's recency in days, order frequency, monetary value and total quantity."""
    return (
        totals_df.filter("o_custkey IS NOT NULL")
        .groupBy("o_custkey")
        .agg(
            *columns(
                recency_days=whole_days_between(
                    "max(o_orderdate)", timestamp_literal(as_of)
                ),
                frequency="count(*)",
                monetary=_total("amount"),
                quantity=_total("quantity"),
            )
        )
    )


def repurchase_gaps(totals_df: DataFrame) -> DataFrame:
    """Return each repeat order with the customer's previous order and the days between them."""
    purchases_df = totals_df.filter("o_custkey IS NOT NULL").select(
        "o_custkey", "o_orderdate", "o_orderkey"
    )
    return (
        with_previous(
            purchases_df, ["o_custkey"], ["o_orderdate", "o_orderkey"], "previous"
        )
        .filter("previous IS NOT NULL")
        .selectExpr(
            "o_orderkey",
            "o_custkey",
            "previous.o_orderkey AS previous_orderkey",
            f"{whole_days_between('previous.o_orderdate', 'o_orderdate')} AS cycle_days",
        )
    )


def build_overview(
    monthly_sales_df: DataFrame, rfm_df: DataFrame, intervals_df: DataFrame
) -> DataFrame:
    """Union monthly and customer metrics into one table, with ``section`` identifying the row type."""
    month_section_df = monthly_sales_df.selectExpr(
        "'month' AS section",
        "year_month AS subject",
        "volume AS quantity",
        "revenue AS amount",
    )
    mean_intervals_df = intervals_df.groupBy("o_custkey").agg(
        *columns(mean_cycle_days="avg(cycle_days)")
    )
    customer_section_df = rfm_df.join(
        mean_intervals_df, "o_custkey", "left"
    ).selectExpr(
        "'customer' AS section",
        "string(o_custkey) AS subject",
        "quantity",
        f"{_round_to_cents('monetary')} AS amount",
        "frequency",
        "recency_days",
        "mean_cycle_days",
    )
    return month_section_df.unionByName(customer_section_df, allowMissingColumns=True)
