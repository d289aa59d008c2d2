import pytest


@pytest.fixture(scope="session")
def sample(data_root) -> str:
    """Return the sample corpus directory."""
    return str(data_root / "sf0.01")
