"""Tests for how many examples the language classifier samples during training."""

import pyarrow as pa
import pytest

from cohortline.llm import language_id


def test_sampled_example_count_scales_linearly_with_training_set_size(monkeypatch):
    batch_sizes = []
    original_thinned = language_id._thinned

    def spy_thinned(examples, rng):
        batch_sizes.append(len(examples))
        return original_thinned(examples, rng)

    def count_sampled_examples(n_per_language: int) -> int:
        """Count the examples read during training, excluding the final full pass."""
        batch_sizes.clear()
        language_id._fit_classifiers(
            pa.table(
                {
                    "lang": ["de", "en"] * n_per_language,
                    "grams": [[1], [2]] * n_per_language,
                    "features": [[1.0]] * 2 * n_per_language,
                }
            )
        )
        return sum(batch_sizes) - 2 * n_per_language

    monkeypatch.setattr(language_id, "_thinned", spy_thinned)
    monkeypatch.setattr(language_id, "_MIN_STEPS", 1)
    assert count_sampled_examples(600) == pytest.approx(
        4 * count_sampled_examples(150), rel=0.1
    )
