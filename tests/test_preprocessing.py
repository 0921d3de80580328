"""Fitted preprocessing stages against brute-force statistics over the customer table."""

import math
import os

import numpy as np

from paysight.operators import features as feat
from paysight.plans import model_ready
from paysight.sources.tables import read_payments


def test_medians_and_scales_match_numpy(spark, data_root):
    base = os.path.join(data_root, "odd")
    customers = feat.customer_features(read_payments(spark, base)).toPandas()
    medians = {r.feature: r for r in model_ready.median_impute(spark, base).collect()}
    scales = {r.feature: r for r in model_ready.scale_features(spark, base).collect()}
    for c in feat.NUMERIC_FEATURES:
        x = customers[c].astype(float)
        present = x.dropna().to_numpy()
        assert medians[c].median == np.median(present) or math.isclose(medians[c].median, np.median(present))
        assert medians[c].filled == int(x.isna().sum())
        filled = x.fillna(np.median(present)).to_numpy()
        assert math.isclose(scales[c].mean, filled.mean(), rel_tol=1e-9, abs_tol=1e-9)
        sd = filled.std()
        want = 0.0 if np.all(filled == filled[0]) else sd
        assert math.isclose(scales[c].deviation, want, rel_tol=1e-6, abs_tol=1e-9)


def test_one_hot_marks_exactly_the_mode(spark, data_root):
    base = os.path.join(data_root, "odd")
    modes = {r.CustomerId: r for r in feat.categorical_modes(read_payments(spark, base)).collect()}
    for r in model_ready.one_hot_encode(spark, base).collect():
        # Indicator names are field_value; no encoded field name holds an underscore.
        field, _, value = r.feature.partition("_")
        mode = modes[r.CustomerId][field]
        assert r.value == (1.0 if mode is not None and str(mode) == value else 0.0), (r, mode)
