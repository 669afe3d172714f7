"""Physical plans keep the properties the reports rely on at scale."""

from __future__ import annotations

import pytest

from storelens.plans import quality, revenue, suites


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _reports(store):
    reports = dict(suites.report_suite(store))
    for name in ("duplicate_emails", "line_total_mismatches", "lines_without_order",
                 "order_total_reconciliation", "orders_before_registration", "quality_scorecard"):
        reports[name] = (lambda fn: lambda: fn(store))(getattr(quality, name))
    return reports


@pytest.fixture(scope="module")
def plans(store01):
    return {name: _plan(build()) for name, build in _reports(store01).items()}


def test_no_python_udfs(plans):
    for name, plan in plans.items():
        assert "EvalPython" not in plan, name
        assert "PythonUDF" not in plan, name


def test_no_cartesian_or_nested_loop_joins(plans):
    for name, plan in plans.items():
        assert "CartesianProduct" not in plan, name
        assert "BroadcastNestedLoopJoin" not in plan, name


def test_date_lookup_pushes_its_filter_to_the_scan(store01):
    plan = _plan(revenue.orders_on_date(store01, "2023-06-15"))
    assert "PushedFilters: [IsNotNull(order_date), EqualTo(order_date,2023-06-15)]" in plan


def test_scans_read_only_needed_columns(store01):
    plan = _plan(revenue.yearly_revenue(store01))
    assert "ReadSchema: struct<order_id:bigint,order_date:date,status:string,total_amount:decimal(12,2)>" in plan
