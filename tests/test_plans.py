"""Physical-plan checks: no Cartesian products or nested-loop joins, no row-at-a-time
Python UDFs, narrow scans, and no single-task exchange over customers or order lines."""

from __future__ import annotations

import pytest

from ledgerline import jobs

# Reports whose plans must stay free of single-partition exchanges; the
# monthly ranking is excluded on purpose (it ranks at most twelve rows).
REPORTS = [
    "customer_order_lines", "customer_total", "sales_by_customer", "sales_by_region",
    "sales_by_country", "country_rank_in_region", "top_country_per_region",
    "quarterly_customer_sales", "top_customers_per_quarter", "longest_order_gap",
    "customer_sales_profile", "region_quarter_sales", "category_product_rank",
    "region_year_growth", "customer_running_total", "top_products_per_month",
    "category_sales_by_region", "customer_cohort_retention", "check_primary_key",
    "check_foreign_key", "store_integrity_summary",
]


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def single_task_exchanges(plan: str) -> list[str]:
    """Single-partition exchanges that carry anything but one partial aggregate per task."""
    lines = plan.splitlines()
    bad = []
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            child = lines[i + 1] if i + 1 < len(lines) else ""
            keyless = "Aggregate(keys=[]" in child or "Aggregate(key=[]" in child
            if not (keyless and "partial_" in child):
                bad.append(line.strip())
    return bad


@pytest.mark.parametrize("name", REPORTS)
def test_report_plans_scale_out(spark, data_dir, name):
    plan = physical_plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    for forbidden in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
                      "ArrowEvalPython"):
        assert forbidden not in plan, forbidden
    assert single_task_exchanges(plan) == []


def test_scans_read_only_needed_columns(spark, data_dir):
    plan = physical_plan(jobs.sales_by_region(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<OrderID:bigint,CustomerID:bigint,ProductID:bigint," \
           "QuantityOrdered:bigint>" in plan
    assert "OrderDate" not in plan


def test_top_k_per_quarter_is_limited_before_the_exchange(spark, data_dir):
    plan = physical_plan(jobs.top_customers_per_quarter(spark, f"{data_dir}/sf0.001"))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_dimensions_are_built_without_sorting_positions(spark, data_dir):
    from ledgerline.plans import normalize
    positions = normalize.product_positions(jobs._export(spark, f"{data_dir}/sf0.001"))
    kept = normalize._earliest_variants(positions, "ProductName", ["ProductUnitPrice", "ProductCategory"])
    plan = physical_plan(kept)
    assert "HashAggregate" in plan and "SortAggregate" not in plan
