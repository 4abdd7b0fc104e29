"""Jobs whose result SQL cannot state, checked against plain NumPy and
pandas versions on the small tables, plus a generated-input check of the
expiry-date parser against Python's own parser."""

import datetime as dt
import math
import os

import numpy as np
import pandas as pd
import pytest
from hypothesis import strategies as st
from hoistline.plans import inspections, modelling, orders


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def _table(data_dir, name):
    return pd.read_parquet(os.path.join(data_dir, f"{name}.parquet"))


def test_inspection_dummies_match_pandas(spark, small):
    got = inspections.inspection_dummies(spark, small).toPandas()
    src = _table(small, "inspections")
    counts = src["inspection_outcome"].value_counts()
    rare = set(counts[counts < 500].index)
    src["inspection_outcome"] = src["inspection_outcome"].map(
        lambda v: "Other" if v in rare else v)
    for col in ("inspection_type", "inspection_outcome"):
        for value in sorted(src[col].dropna().unique()):
            name = [c for c in got.columns if c == f"{col}_{value}" or c.startswith(f"{col}_{value}~")]
            assert name, value
    expected = sum(src[c].notna().sum() for c in ("inspection_type", "inspection_outcome"))
    indicator_cols = [c for c in got.columns if c not in ("inspection_id", "device_id")]
    assert int(got[indicator_cols].to_numpy().sum()) == expected
    assert len(got) == len(src)


def test_embedding_union_matches_numpy(spark, small):
    got = {r["vec_id"]: np.array(r["features"])
           for r in modelling.embedding_feature_union(spark, small).collect()}
    src = _table(small, "embeddings").dropna(subset=["embedding"])
    X = np.stack(src["embedding"].to_numpy()).astype(np.float32).astype(float)
    lo, hi = X.min(0), X.max(0)
    mm = np.where(hi > lo, (X - lo) / np.where(hi > lo, hi - lo, 1), 0.0)
    sd = X.std(0)
    std = np.where(sd > 0, (X - X.mean(0)) / np.where(sd > 0, sd, 1), 0.0)
    q1, q2, q3 = np.percentile(X, [25, 50, 75], axis=0)
    iqr = np.where(q3 - q1 == 0, 1.0, q3 - q1)
    rob = (X - q2) / iqr
    Xc = X - X.mean(0)
    _, _, vt = np.linalg.svd(Xc, full_matrices=False)
    comps = vt[:7].copy()
    for c in comps:
        if c[np.argmax(np.abs(c))] < 0:
            c *= -1
    expected = np.hstack([mm, std, rob, Xc @ comps.T])
    for i, vec_id in enumerate(src["vec_id"]):
        assert np.allclose(got[vec_id], expected[i], atol=1e-6)


def test_risk_quartiles_within_rank_tolerance(spark, small):
    row = orders.risk_quartiles_approx(spark, small).first()
    scores = np.sort(_table(small, "compliance_orders")["risk_score"].dropna().to_numpy())
    n = len(scores)
    assert row["scored"] == n
    for q, value in ((0.25, row["q1"]), (0.5, row["median"]), (0.75, row["q3"])):
        lo = np.searchsorted(scores, value, "left")
        hi = np.searchsorted(scores, value, "right")
        assert lo - 0.01 * n <= q * n <= hi + 0.01 * n
    assert row["q1"] <= row["median"] <= row["q3"]


def test_forest_jobs(spark, small):
    imp = modelling.random_forest_fit(spark, small).toPandas()
    assert set(imp["trees"]) == {100}
    assert math.isclose(imp["importance"].sum(), 1.0, rel_tol=1e-6)
    row = modelling.train_evaluate_forest(spark, small).first()
    assert row["n_test"] == math.ceil((row["n_train"] + row["n_test"]) / 4)
    assert 0.0 <= row["weighted_precision"] <= 1.0


MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]
texts = st.builds(
    lambda d, zero, m, case, y: f"{'0' if zero and d < 10 else ''}{d}-{case(m)}-{y:02d}",
    st.integers(0, 39), st.booleans(), st.sampled_from(MONTHS + ["sept", "xyz", "ja"]),
    st.sampled_from([str.lower, str.upper, str.title]), st.integers(0, 99))
