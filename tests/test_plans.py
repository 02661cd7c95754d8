"""Physical plans: pushdown, pruning, top-k, no Python in reports, no global windows."""

from __future__ import annotations

import re

from dimwright import jobs
from tests.helpers import plan_text

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF")

REPORTS = [
    jobs.brand_summary,
    jobs.top_rated_phones,
    jobs.price_by_brand_os,
    jobs.brand_speed_bins,
    jobs.ram_brand_summary,
    jobs.fastest_charging,
    jobs.rating_by_brand_5g,
    jobs.speed_price_correlation,
    jobs.performance_per_price,
    jobs.battery_by_os,
    jobs.brand_scorecard,
    jobs.composite_ranking,
    jobs.normalized_features,
    jobs.popular_resolution,
    jobs.salary_ranking,
    jobs.employee_directory,
    jobs.high_paying_departments,
]


def test_reports_run_without_python(spark, sf001):
    for job in REPORTS:
        text = plan_text(job(spark, sf001))
        assert not any(node in text for node in PYTHON_NODES), job.__name__


def test_scoring_has_no_table_wide_window(spark, sf001):
    for job in (jobs.normalized_features, jobs.composite_ranking, jobs.feature_extrema):
        assert "Window" not in plan_text(job(spark, sf001)), job.__name__


def test_completeness_filter_reaches_the_scan(spark, sf001):
    text = plan_text(jobs.brand_summary(spark, sf001))
    pushed = re.search(r"PushedFilters: \[([^\]]*)\]", text).group(1)
    assert "IsNotNull(brand_name)" in pushed and "IsNotNull(resolution_width)" in pushed


def test_location_filter_reaches_the_scan_and_departments_broadcast(spark, sf001):
    text = plan_text(jobs.employees_in_location(spark, sf001))
    assert "EqualTo(location,Dhaka)" in text
    assert "BroadcastHashJoin" in text


def test_directory_reads_only_needed_columns(spark, sf001):
    text = plan_text(jobs.employee_directory(spark, sf001))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", text)
    assert "struct<name:string,department_id:bigint>" in schemas
    assert all("salary" not in s and "joining_date" not in s for s in schemas)


def test_top_k_is_not_a_full_sort(spark, sf001):
    for job in (jobs.top_rated_phones, jobs.fastest_charging, jobs.top_paid_employees, jobs.composite_ranking):
        assert "TakeOrderedAndProject" in plan_text(job(spark, sf001)), job.__name__


def test_fold_runs_on_distinct_names_only(spark, sf001):
    text = plan_text(jobs.brand_spelling_variants(spark, sf001))
    python_at = text.index("ArrowEvalPython")
    # The Python step sits above the aggregate that reduces the feed to its distinct names.
    assert "HashAggregate" in text[python_at:]
