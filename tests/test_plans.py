"""Physical-plan checks: pushdown, pruning, no Python outside the page parse, bounded top-k."""

import os

import pytest

from gondola import queries

from .conftest import data_root


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.001")


def test_date_range_reaches_the_scan(spark, folder):
    plan = queries.product_period_slice(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(price_date), GreaterThanOrEqual(price_date,2024-06-01)" in plan


def test_run_date_filter_and_pruning(spark, folder):
    plan = queries.missing_value_gate(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<reading_id:bigint,observed_at:timestamp,price_date:date,product:string,price:double>" \
        in plan
    plan = queries.month_calendar(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<price_date:date>" in plan


@pytest.mark.parametrize("name", ["basket_change", "month_to_date_change", "weekly_change", "top_risers",
                                  "daily_report", "first_price_per_product"])
def test_no_python_outside_page_parsing(spark, folder, name):
    plan = _plan(getattr(queries, name)(spark, folder))
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_page_parse_is_the_only_python(spark, folder):
    assert "ArrowEvalPython" in _plan(queries.daily_observations(spark, folder))


def test_daily_price_is_a_hash_aggregate(spark, folder):
    plan = _plan(queries.daily_history(spark, folder))
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_movers_use_group_limit(spark, folder):
    assert "WindowGroupLimit" in _plan(queries.top_risers(spark, folder))


def test_feed_is_aggregated_once_per_report_job(spark, folder):
    plan = _plan(queries.daily_report(spark, folder))
    assert "price_readings" not in plan


def test_reports_read_only_the_columns_in_use_of_the_daily_history(spark, folder):
    plan = queries.month_to_date_change(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<price_date:date>" in plan and "ExistingRDD" not in plan
