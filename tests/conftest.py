import os
from pathlib import Path

import pytest

from candlewatch import build_session
from candlewatch.sources.tables import AppendTable, SnapshotTable
from tests.support import INJECTED_FAILURES


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # On tiny inputs the JVM's optimizing compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_tables() -> str:
    """Return the directory containing the mid-sized sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session", autouse=True)
def stoppable():
    """Patch table writes so tests can inject a failure at a chosen write."""

    def with_failure_injection(write):
        def write_or_fail(table, df):
            if any(
                table.path.startswith(prefix) and table.layout == layout
                for prefix, layout in list(INJECTED_FAILURES)
            ):
                raise InterruptedError("planned stop")
            write(table, df)

        return write_or_fail

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(AppendTable, "append", with_failure_injection(AppendTable.append))
        patch.setattr(
            SnapshotTable, "publish", with_failure_injection(SnapshotTable.publish)
        )
        yield
