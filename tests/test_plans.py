"""Physical plans have the shape the jobs are designed for."""

import pytest

from tenantkit.plans import catalog, operations, templates


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_reach_the_scan(spark, sf001):
    plan = executed_plan(catalog.exclude_staging(spark, sf001))
    assert "In(type, [Lakehouse,Warehouse])" in plan


def test_masking_is_a_single_pass(spark, sf001):
    plan = executed_plan(templates.mask_repository_parameters(spark, sf001))
    assert "Exchange" not in plan


def test_operation_checks_are_limited_before_the_shuffle(spark, sf001):
    plan = executed_plan(operations.operation_outcomes(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan
