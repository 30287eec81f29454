import pytest
from hypothesis import settings

from spreadscan.llm.latent_index import LatentIndex

# Disable Hypothesis deadlines because Spark competes with these tests for CPU.
settings.register_profile("repeatable", deadline=None, derandomize=True)
settings.load_profile("repeatable")


@pytest.fixture
def fitted_indexes(monkeypatch) -> list[LatentIndex]:
    """Record the indexes returned by ``LatentIndex.fit`` during the test, in call order."""
    original_fit, indexes = LatentIndex.fit, []

    def fit_spy(*args) -> LatentIndex:
        indexes.append(original_fit(*args))
        return indexes[-1]

    monkeypatch.setattr(LatentIndex, "fit", fit_spy)
    return indexes
