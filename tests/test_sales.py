"""End-to-end test of the sales analysis on a small set of orders."""

from datetime import datetime

from fleetjolt.jobs.analyses import analyse_sales
from tests.builders import NAN, make_df
from tests.comparing import assert_same_rows


def test_sales_analysis_end_to_end(spark, store):
    products = [(1, "plum", 2.0), (2, "unpriced", NAN), (3, "sample", 0.125)]
    orders = [
        (1, 7, datetime(2024, 1, 1, 12)),
        (3, 7, datetime(2024, 1, 4, 11)),
        (2, 7, datetime(2024, 1, 4, 11)),
        (4, 8, datetime(2024, 2, 1, 1)),
        (5, None, datetime(2024, 3, 1)),
        (6, 7, None),
        (7, 7, datetime(2024, 1, 2)),
    ]
    line_items = [
        (1, 1, 3),
        (1, 1, 3),
        (2, 2, 5),
        (3, 1, NAN),
        (4, 3, 1),
        (5, 2, None),
        (6, 1, 9),
        (7, 99, 1),
        (99, 1, 1),
    ]
    input_dfs = (
        make_df(spark, "lineitem", line_items),
        make_df(spark, "orders", orders),
        make_df(spark, "part", products),
    )
    assert_same_rows(
        analyse_sales(store, *input_dfs, as_of=datetime(2024, 2, 1)).collect(),
        [
            ("month", "202401", 11.0, 12.0, None, None, None),
            ("month", "202402", 1.0, 0.12, None, None, None),
            ("month", "202403", 0.0, 0.0, None, None, None),
            ("customer", "7", 11.0, 12.0, 3, 27, 1.0),
            ("customer", "8", 1.0, 0.12, 1, -1, None),
        ],
    )
    assert store.table("priced_lines").read().count() == 7
    assert_same_rows(
        store.table("repurchase_gaps").read().collect(), [(2, 7, 1, 2), (3, 7, 2, 0)]
    )
