import pytest

from tests.llm.support import make_random_text, write_tables


@pytest.fixture(scope="session")
def long_text() -> str:
    """Return a text that exceeds a task's per-batch byte limit."""
    return make_random_text(700_000, seed=0)


@pytest.fixture(scope="session")
def no_data(spark, tmp_path_factory) -> str:
    return write_tables(spark, tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def many_small_tasks(spark):
    """Split even small inputs across several partitions and Arrow batches to exercise boundary handling."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)
