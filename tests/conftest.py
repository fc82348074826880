from uuid import uuid4

import pytest

from holdfast.session import build_session
from tests import odd_tables
from tests.fake_models import RecordingModels
from tests.support import data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Results must not depend on the session time zone, so test with an unusual UTC offset.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Override the Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(overrides: dict[str, object]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.fixture
def as_on_a_cluster(configure):
    """Simulate large-scale execution: no auto-broadcast, no partition coalescing, many Arrow batches per task."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 3,
        }
    )


@pytest.fixture(scope="session")
def odd():
    """Return the edge-case experiment tables as lists of dicts."""
    return odd_tables.make_edge_case_tables()


@pytest.fixture(scope="session")
def odd_dir(odd, tmp_path_factory):
    return odd_tables.write_tables(odd, tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def no_gold_dir(odd, tmp_path_factory):
    return odd_tables.write_tables(
        odd_tables.without_gold(odd), tmp_path_factory.mktemp("no-gold")
    )


@pytest.fixture(scope="session")
def empty_dir(odd, tmp_path_factory):
    return odd_tables.write_tables(
        odd_tables.without_rows(odd), tmp_path_factory.mktemp("empty")
    )


@pytest.fixture(scope="session")
def sample_dir():
    return data_dir("sf0.01")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "out put")


@pytest.fixture
def recorder(tmp_path):
    return RecordingModels(tmp_path / "calls")


@pytest.fixture(params=["tasks", "spark only"])
def any_file_system(request, spark, tmp_path):
    """Return a local directory and its path: either one tasks can open directly or a Hadoop-only ViewFS URI."""
    if request.param == "tasks":
        return tmp_path / "root", f"{tmp_path}/root"
    mount_table = f"m{uuid4().hex}"
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./mounted", tmp_path.as_uri()
    )
    return tmp_path / "root", f"viewfs://{mount_table}/mounted/root"
