import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from logtimeline.session import build_session
from logtimeline.sources.archive import SCHEMAS
from tests.awkward import write_archive, write_edge_case_archive


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Results must not depend on the session time zone, so test with an unusual one.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.driver.memory": "4g",
            # The tests run thousands of tiny jobs, so the JVM's C1 JIT compiler is sufficient.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.log.level": "ERROR",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_archive(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def archive(spark, data_dir, tmp_path_factory) -> str:
    """Combine the smallest sample archive with the edge-case rows and return the path."""
    archive_dir = Path(write_edge_case_archive(tmp_path_factory.mktemp("archive")))
    for name in SCHEMAS:
        edge_cases = pq.read_table(archive_dir / f"{name}.parquet")
        sample = pq.read_table(data_dir / "sf0.001" / f"{name}.parquet").cast(
            edge_cases.schema
        )
        pq.write_table(
            pa.concat_tables([sample, edge_cases]), archive_dir / f"{name}.parquet"
        )
    return str(archive_dir)


@pytest.fixture(scope="session")
def empty_archive(spark, tmp_path_factory) -> str:
    return write_archive(tmp_path_factory.mktemp("empty"))
