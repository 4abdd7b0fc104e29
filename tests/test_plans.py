"""Plan shape: no Python functions in the jobs' plans, column pruning at the
scan, and no window without a partition over the event tables."""

import os

import pytest

from hoistline.plans import inspections, licences, orders, registry


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    inspections.inspection_anchor_split, inspections.first_inspection_values,
    inspections.inspections_order_flag, registry.reconciled_rows, registry.licence_inspection_left,
    registry.registry_inspection_join, orders.device_order_text, orders.impute_risk_scores,
    licences.licence_expiry_year_month,
])
def test_no_python_udf_and_no_global_window(spark, data_root, job):
    plan = _plan(job(spark, os.path.join(data_root, "sf0.001")))
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    for line in plan.splitlines():
        if "Window [" in line:
            assert "partition" in line.lower() or "specifiedwindowframe" not in line.lower()


def test_scan_reads_only_needed_columns(spark, data_root):
    df = licences.licences_by_province(spark, os.path.join(data_root, "sf0.001"))
    scans = [l for l in _plan(df).splitlines() if "FileScan parquet" in l]
    assert scans and all("ReadSchema: struct<location:string>" in l for l in scans)


def test_active_filter_reaches_the_scan(spark, data_root):
    df = registry.active_installed(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(licence_status), EqualTo(licence_status,ACTIVE)" in plan


def test_history_features_has_no_window(spark, data_root):
    from hoistline.operators.cleaning import collapse_rare
    from hoistline.operators.features import history_features
    src = inspections.inspections(spark, os.path.join(data_root, "sf0.001"))
    feats = history_features(collapse_rare(src, "inspection_outcome", 500), "device_id",
                             "inspection_date", "inspection_id", "inspection_type",
                             "inspection_outcome", "latest")
    assert "Window" not in _plan(feats.drop("label"))
