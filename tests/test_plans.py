"""Physical plans: filters reach the scan, and no query pairs rows without a key."""

from __future__ import annotations

import pytest

from loomwork.plans import clicks, customers, graph, health, orders, sensors, warehouse


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filter_and_projection_reach_the_scan(spark, sf_small):
    text = plan_text(warehouse.agg_grouped(spark, sf_small))
    assert "PushedFilters: [IsNotNull(l_shipdate), LessThanOrEqual(l_shipdate" in text
    assert "ReadSchema: struct<l_quantity:double,l_extendedprice:double,l_discount:double,l_tax:double," in text


QUERIES = [
    orders.order_full_info, orders.latest_order_status, orders.status_orphans, orders.erase_subjects,
    customers.customers_scd1, customers.customer_merge, customers.customer_people_fuzzy_match,
    clicks.click_sessions, clicks.top_items_per_state, clicks.user_lifetime_value,
    health.health_correlation, health.health_cohort_comparison,
    sensors.sensor_gaps, sensors.sensor_missing_periods, sensors.sensor_autocorrelation,
    graph.graph_two_hop, graph.graph_degree,
    warehouse.join_star, warehouse.join_asof,
]


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_cartesian_or_nested_loop(spark, sf_small, query):
    text = plan_text(query(spark, sf_small))
    assert "CartesianProduct" not in text
    assert "BroadcastNestedLoopJoin" not in text
