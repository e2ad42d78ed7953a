import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from rolebook import session
from rolebook.plans.scratch import create_empty_target
from rolebook.sources.files import FolderSource
from rolebook.workspace import delete_scratch_folders
from tests.support import write_extracts

# The tests run thousands of tiny jobs, so compilation and checksum files would otherwise dominate the runtime.
TEST_SPARK_CONF = {
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.ui.retainedExecutions": "10",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a SparkSession in a time zone with daylight saving time. Results must not depend on the time zone."""
    base_dir = tmp_path_factory.mktemp("spark")
    local_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
    }
    with session.create_session_builder().master("local[*]").config(
        map=local_conf | TEST_SPARK_CONF
    ).getOrCreate() as spark_session:
        spark_session.sparkContext.setLogLevel("ERROR")
        if not spark_session.conf.get("spark.checkpoint.dir", None):
            spark_session.sparkContext.setCheckpointDir(str(base_dir / "shared"))
        yield spark_session
        delete_scratch_folders(spark_session)


@pytest.fixture(scope="session")
def data_dir():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def extracts(tmp_path_factory):
    """Return a factory that writes each table's rows to an extracts folder and returns its path. Omitted tables are empty."""
    return lambda **tables: write_extracts(tmp_path_factory.mktemp("extracts"), tables)


@pytest.fixture
def source(spark, extracts):
    return lambda **tables: FolderSource(spark, extracts(**tables))


@pytest.fixture
def target(spark):
    return create_empty_target(spark)


@pytest.fixture
def configure(spark):
    """Provide a function that overrides the session config until the test ends."""
    with ExitStack() as stack:
        yield lambda overrides: stack.enter_context(
            session.overridden(spark, overrides)
        )
