"""Sales analysis and feature vector clustering jobs that write their result tables."""

from datetime import datetime

from pyspark.sql import DataFrame

from fleetjolt.operators.materialize import materialize
from fleetjolt.plans import sales
from fleetjolt.plans.clustering import DEFAULT_SEED, ClusterModel
from fleetjolt.sources.store import Store


def analyse_sales(
    store: Store,
    lines: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Write priced line items, monthly sales, customer RFM metrics and repurchase intervals, and return an overview.

    Recency is computed relative to ``as_of``, so results do not depend on when the job runs.
    """
    store.table("priced_lines").replace(sales.priced_lines(lines, orders, products))
    order_totals = materialize(sales.compute_order_totals(lines, orders, products))
    return sales.build_overview(
        store.table("monthly_sales").replace(sales.compute_monthly_sales(order_totals)),
        store.table("customer_values").replace(
            sales.customer_values(order_totals, as_of)
        ),
        store.table("repurchase_gaps").replace(sales.repurchase_gaps(order_totals)),
    )


def cluster_embeddings(
    store: Store, embeddings: DataFrame, k: int = 2, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Fit and save a clustering model, then label the embeddings with it."""
    model = ClusterModel.fit(embeddings, ["vec_id"], "embedding", k, seed)
    store.table("cluster_model").replace(model.as_table(store.spark))
    return label_embeddings(store, embeddings, model)


def label_embeddings(
    store: Store, embeddings: DataFrame, model: ClusterModel | None = None
) -> DataFrame:
    """Write cluster assignments using ``model`` or the saved model, and quarantine invalid vectors."""
    model = model or ClusterModel.from_table(store.table("cluster_model").read())
    store.table("unusable_vectors").replace(model.unusable(embeddings, "embedding"))
    assignments = model.label(embeddings, "embedding").select(
        "vec_id", "cluster", "distance"
    )
    return store.table("vector_clusters").replace(assignments)
