"""Test helpers for inspecting Spark execution metrics and partition sizes."""

from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame


def collect_plan_metric(df: DataFrame, node_prefix: str, metric: str) -> list[int]:
    """Execute ``df`` and return ``metric`` for each plan node whose name starts with ``node_prefix``."""
    df.collect()
    matching_nodes = (
        node
        for node in _walk_plan(df._jdf.queryExecution().executedPlan())
        if node.nodeName().startswith(node_prefix)
    )
    return [node.metrics().apply(metric).value() for node in matching_nodes]


def count_rows_per_partition(df: DataFrame) -> list[int]:
    """Return the row count of each non-empty partition."""
    return list(
        Counter(
            row[-1] for row in df.selectExpr("*", "spark_partition_id()").collect()
        ).values()
    )


def _walk_plan(plan) -> Iterator:
    yield plan
    if plan.nodeName() == "AdaptiveSparkPlan":
        yield from _walk_plan(plan.executedPlan())
    elif plan.nodeName().endswith("QueryStage"):
        yield from _walk_plan(plan.plan())
    for index in range(plan.children().size()):
        yield from _walk_plan(plan.children().apply(index))
