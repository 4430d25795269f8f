"""Physical plans: broadcast lookups, pushed filters, one wide shuffle, no Python outside the workbook scan."""

from __future__ import annotations

import pytest

from conftest import rows_of
from rentwise.operators import sheets as H
from rentwise.plans import models
from rentwise.plans.workbooks import Workbooks
from rentwise.sources.workbooks import decode_workbooks

PYTHON_NODES = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted_plan(df) -> str:
    """The formatted explain text, which lists every pushed filter of each scan."""
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_mart_plan_broadcasts_lookups_and_pushes_filters(spark, data_root):
    df = models.build_mart(*models._raw(spark, str(data_root / "sf0.01")))
    plan = formatted_plan(df)
    physical = executed_plan(df)
    assert physical.count("BroadcastHashJoin") == 2
    assert "SortMergeJoin" not in physical
    assert "EqualTo(series,mortgage_special_rates)" in plan
    assert "In(term, [" in plan


def test_listings_rollup_shuffles_wide_rows_once(spark, data_root):
    plan = executed_plan(models.listings_monthly(spark, str(data_root / "sf0.01")))
    assert plan.count("Exchange hashpartitioning(listing_id") == 1
    assert plan.count("Exchange") == 2


@pytest.mark.parametrize("name", ["mart_affordability", "test_models", "listings_monthly", "rate_sensitivity",
                                  "rental_trends", "check_not_null", "listing_price_cuts"])
def test_no_python_outside_the_workbook_scan(spark, data_root, name):
    df = getattr(models, name)(spark, str(data_root / "sf0.01"))
    plan = df._jdf.queryExecution().toString()
    assert not any(node in plan for node in PYTHON_NODES)


def test_results_do_not_depend_on_partitioning(spark, data_root):
    data_dir = str(data_root / "odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append((rows_of(models.build_mart(*models._raw(spark, data_dir)).collect()),
                            rows_of(models.listings_monthly(spark, data_dir).collect())))
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_file_names_are_read_once_per_workbook(spark):
    wb = Workbooks(spark.createDataFrame([("/landing/hb21-monthly.xlsx", b"")], "path string, content binary"))
    assert "substring_index" in executed_plan(H.workbook_sheets(wb.cells)).lower()
    assert "substring_index" not in executed_plan(H.data_sheets(wb.cells, wb.summary)).lower()


def test_workbooks_stored_in_one_part_are_decoded_by_all_cores(spark):
    landed = spark.createDataFrame([(f"/landing/{i}.xlsx", b"") for i in range(40)], "path string, content binary").coalesce(1)
    assert decode_workbooks(landed).rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
