"""Tests for physical plan efficiency and the storage location of intermediate data."""

from types import SimpleNamespace

import pytest

from tests.support import make_df, make_raw_line, get_physical_plan
from tillwash.models.anomalies import AnomalyModel
from tillwash.operators.recovery import match_cancellations
from tillwash.plans import collect_queries
from tillwash.session import (
    SHARED_FOLDER_SETTING,
    broadcast_threshold,
    shared_folder,
    temporary_settings,
    work_folder,
)


@pytest.fixture
def plan(spark, small_dir):
    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield lambda name: get_physical_plan(collect_queries()[name](spark, small_dir))


@pytest.mark.parametrize(
    "name", ["clean_retail", "sql_view_violations", "boxplot_outliers"]
)
def test_row_level_queries_avoid_shuffles_and_python_udfs(plan, name):
    physical_plan = plan(name)
    assert physical_plan.count("FileScan") == 1
    assert "Exchange" not in physical_plan
    assert "Python" not in physical_plan


@pytest.mark.parametrize(
    "name",
    [
        "audit_report",
        "profile_describe",
        "format_reconciliation",
        "column_dependencies",
        "completeness_by_country_month",
        "daily_quality_alerts",
        "approx_distinct_counts",
        "approx_rolling_customers",
        "repeated_lines",
    ],
)
def test_reports_scan_extract_once(plan, name):
    assert plan(name).count("FileScan") == 1


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("negative_value_rows", "Or(LessThan(quantity,0),LessThan(unitprice,0.0))"),
        ("missing_value_rows", "Or(IsNull(customerid),IsNull(description))"),
        ("placeholder_description_rows", "EqualTo(description,?)"),
        ("boxplot_outliers", "GreaterThan(quantity,"),
        ("top_products_by_country", "IsNotNull(unitprice)"),
    ],
)
def test_predicates_are_pushed_down(plan, name, pushed):
    assert pushed in plan(name).partition("PushedFilters")[2]


def test_unused_columns_are_pruned_and_dates_are_parsed_once(plan):
    physical_plan = plan("cohort_retention")
    assert "ReadSchema: struct<invoicedate:string,customerid:double>" in physical_plan
    assert physical_plan.count("regexp_replace(invoicedate") == 1


@pytest.mark.parametrize(
    ("job", "most_scans"),
    [
        (match_cancellations, 2),
        (lambda raw_df: AnomalyModel.fit(raw_df).score(raw_df), 3),
    ],
    ids=["cancellations", "anomalies"],
)
def test_large_lookups_do_not_rescan_extract(spark, unfriendly, job, most_scans):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    raw_df = make_df(
        spark, [make_raw_line(), make_raw_line(invoiceno="C200002", quantity=-1)]
    )
    job(raw_df.mapInArrow(count_rows, raw_df.schema)).collect()
    assert rows_read.value <= 2 * most_scans


def test_top_products_applies_partial_limit_before_shuffle(plan):
    assert "10, Partial" in plan("top_products_by_country")


def test_work_folders_are_unique_and_under_configured_shared_folder():
    session = SimpleNamespace(
        conf={SHARED_FOLDER_SETTING: "hdfs:///shared/"}, sparkContext=None
    )
    assert work_folder(session, "export").startswith("hdfs:///shared/tillwash/export-")
    assert work_folder(session, "export") != work_folder(session, "export")


def test_shared_folder_falls_back_to_temp_dir_only_in_local_mode():
    checkpoint_dirs = []
    context = SimpleNamespace(
        getCheckpointDir=lambda: None, setCheckpointDir=checkpoint_dirs.append
    )
    session = SimpleNamespace(conf={}, sparkContext=context)
    context.master = "yarn"
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        shared_folder(session)
    context.master = "local[2]"
    assert [shared_folder(session)] == checkpoint_dirs


@pytest.mark.parametrize(
    ("setting", "limit"), [("-1", -1), ("900b", 900), ("10MB", 10 * 2**20)]
)
def test_broadcast_threshold_matches_session_config(spark, setting, limit):
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": setting}):
        assert broadcast_threshold(spark) == limit
