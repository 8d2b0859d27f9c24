"""Every query with a SQL statement returns the statement's rows, at sf0.01 and on
the odd tables (nulls, repeated rows and keys)."""

import pytest

from taxilake.plans import jobs, trips, zones
from taxilake.plans.sql_statements import statements
from tests.compare import assert_matches_sql

MODULES = [trips, zones, jobs]
# The export's column order is open: partition columns come last when read back.
OPEN_ORDER = {"export_json_full", "export_json_month", "register_external_export", "save_external_table"}
ORDERED = {
    "monthly_row_counts",
    "monthly_counts_gold",
    "monthly_counts_export",
    "top_pickup_boroughs",
    "top_borough_journeys",
    "top_vendor_revenue",
    "approx_top_zone_pairs",
}


def query_function(name):
    for module in MODULES:
        fn = getattr(module, f"{name}_query", None)
        if fn is not None:
            return fn
    return None


CASES = [n for n in statements() if query_function(n) is not None]


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_query_matches_sql(spark, request, name, which):
    folder = request.getfixturevalue(which)
    df = query_function(name)(spark, folder)
    assert_matches_sql(df, folder, statements()[name], ordered=name in ORDERED, check_names=name not in OPEN_ORDER)
