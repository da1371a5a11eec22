"""Plan shape: pushdown, pruning, no Python evaluation, no cartesian products."""

from __future__ import annotations

import inspect
import os

import pytest

from ledgerlens.plans import folder_reports


def _reports():
    return [n for n, f in inspect.getmembers(folder_reports, inspect.isfunction)
            if f.__module__ == folder_reports.__name__ and not n.startswith("_") and "percent" not in n]


def _plan(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("name", _reports())
def test_no_python_or_cartesian_nodes(spark, data_dir, name):
    plan = _plan(getattr(folder_reports, name)(spark, os.path.join(data_dir, "sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, (name, node)


def test_filters_reach_the_scan(spark, data_dir):
    plan = _plan(folder_reports.high_value_system_errors(spark, os.path.join(data_dir, "sf0.001")))
    assert ("PushedFilters: [IsNotNull(iso_response_code), IsNotNull(amount), EqualTo(iso_response_code,96), "
            "In(currency, [AED,SAR]), GreaterThan(amount,2000.00)]") in plan
    assert "ReadSchema: struct<merchant_id:string,amount:decimal(12,2),currency:string,iso_response_code:int>" in plan


def test_only_needed_columns_are_read(spark, data_dir):
    plan = _plan(folder_reports.approval_rate(spark, os.path.join(data_dir, "sf0.001")))
    assert "ReadSchema: struct<status:string>" in plan


def test_dimension_is_broadcast(spark, data_dir):
    plan = _plan(folder_reports.avg_value_by_category(spark, os.path.join(data_dir, "sf0.001")))
    assert "BroadcastHashJoin" in plan


def test_top_tiles_use_no_global_ntile(spark, data_dir):
    df = folder_reports.top_percent_customers(spark, os.path.join(data_dir, "sf0.001"))
    assert "ntile" not in _plan(df).lower()


@pytest.mark.parametrize("name", ["merchant_fraud_counts", "merchant_chargeback_totals", "merchant_sla_breaches",
                                  "merchant_sla_breaches_fixed", "product_return_rate"])
def test_merchant_and_product_reports_never_end_in_one_task(spark, data_dir, name):
    plan = _plan(getattr(folder_reports, name)(spark, os.path.join(data_dir, "sf0.001")))
    assert "SinglePartition" not in plan and "REPARTITION_BY_NUM" not in plan


def test_orders_are_shuffled_once_before_their_join(spark, data_dir):
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        plan = _plan(folder_reports.revenue_growth_mom(spark, os.path.join(data_dir, "sf0.001")))
    finally:
        spark.conf.set(limit, before)
    assert plan.count("hashpartitioning(order_id") == 2  # one for the orders, one for their lines
