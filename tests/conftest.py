import json
import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from affinity.session import build_session, temporary_settings
from tests.awkward import EDGE_CASE_TABLES
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.master": "local[*, 2]",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn512m",
        "spark.buffer.pageSize": "2m",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("affinity tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


class DataFolders(dict):
    """Data directories keyed by name. ``TEST_DATA_DIR`` is only required to look up a generated dataset."""

    def __missing__(self, name: str) -> str:
        return os.path.join(
            os.environ["TEST_DATA_DIR"], {"small": "sf0.001", "medium": "sf0.01"}[name]
        )


@pytest.fixture(scope="session")
def folders(tmp_path_factory: pytest.TempPathFactory) -> dict[str, str]:
    """Return the directories of the generated (small and medium), edge-case and empty datasets."""
    return DataFolders(
        awkward=write_tables(tmp_path_factory.mktemp("awkward"), EDGE_CASE_TABLES),
        empty=write_tables(tmp_path_factory.mktemp("empty"), {}),
    )


@pytest.fixture
def reports(caplog: pytest.LogCaptureFixture) -> Callable[[str], list[dict]]:
    """Provide a function that returns the metrics logged so far for an event."""

    def get_event_metrics(event: str) -> list[dict]:
        entries = [
            json.loads(record.message)
            for record in caplog.records
            if record.name == "affinity"
        ]
        return [entry for entry in entries if entry["event"] == event]

    return get_event_metrics


@pytest.fixture(params=["small_plans", "large_plans"])
def both_plans(request: pytest.FixtureRequest) -> None:
    """Run a test twice, with the query plans for small inputs and for large inputs."""
    if request.param == "large_plans":
        request.getfixturevalue("large_plans")


@pytest.fixture
def large_plans(spark: SparkSession) -> Iterator[None]:
    """Force large-input query plans by disabling automatic broadcast joins and AQE partition coalescing."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with temporary_settings(spark, settings):
        yield
