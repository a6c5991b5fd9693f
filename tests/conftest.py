import os
from pathlib import Path

import pytest

from aerolake import Lake, create_session
from aerolake.sources import staging

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a non-UTC zone to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
    }
    os.environ.setdefault("PYSPARK_SUBMIT_ARGS", "--driver-memory 4g pyspark-shell")
    session = create_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample extracts for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "air traffic"))


@pytest.fixture
def stop_while_publishing(monkeypatch):
    """Return a function that makes the next publish of a given table fail, leaving earlier tables published."""

    def inject_failure(table_name: str) -> None:
        original_publish_step = staging._publish_step

        def fail_once(staged, step):
            if step["table"]["path"].endswith(table_name):
                monkeypatch.setattr(staging, "_publish_step", original_publish_step)
                raise InterruptedError("stopped by the test")
            original_publish_step(staged, step)

        monkeypatch.setattr(staging, "_publish_step", fail_once)

    return inject_failure
