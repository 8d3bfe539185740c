from __future__ import annotations

import tracemalloc

import numpy as np
import pytest

from tripmart.llm import quality_views
from tripmart.llm.quality_views import LogisticModel


def test_batched_fit_matches_full_batch_without_copying_features(monkeypatch):
    rng = np.random.default_rng(0)
    features = rng.standard_normal((20_001, 64), np.float32)
    labels = (features[:, :4].sum(axis=1) > rng.logistic(size=len(features))).astype(
        np.int32
    )
    tracemalloc.start()
    try:
        model = LogisticModel.fit(features, labels, penalty=1.0)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < features.nbytes / 2

    monkeypatch.setattr(quality_views, "EXAMPLES_AT_ONCE", len(features))
    full_batch_model = LogisticModel.fit(features, labels, penalty=1.0)
    assert [*model.weights, model.bias] == pytest.approx(
        [*full_batch_model.weights, full_batch_model.bias], abs=1e-9
    )
