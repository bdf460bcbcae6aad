import pytest

from margenta.operators.fernet import KEY_ENV_VAR, NEW_KEY_ENV_VAR
from margenta.session import get_session
from margenta.sources.tables import TABLE_SCHEMAS
from tests.brute_force import Fernet
from tests.odd_data import write_edge_case_tables
from tests.support import KEY_BYTES, sample_dir, write_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        # Hundreds of queries in one JVM generate more code than the default code cache can hold.
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xms2g",
        "spark.driver.memory": "4g",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Use a non-UTC time zone to expose results that depend on it.
        "spark.sql.session.timeZone": "America/Bogota",
    }
    # Four cores, with one retry per failed task.
    session = get_session("local[4,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(autouse=True)
def no_keys_in_environment(monkeypatch):
    monkeypatch.delenv(KEY_ENV_VAR, raising=False)
    monkeypatch.delenv(NEW_KEY_ENV_VAR, raising=False)


@pytest.fixture
def settings(spark):
    """Override session settings for one test."""
    original_values = {}

    def apply_overrides(overrides: dict) -> None:
        for name, value in overrides.items():
            original_values.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_overrides
    for name, value in original_values.items():
        spark.conf.set(name, value)


@pytest.fixture
def many_ranges(settings):
    """Keep small inputs spread over many partitions to simulate large inputs."""
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.shuffle.partitions": 7,
        }
    )


@pytest.fixture(scope="session")
def fernet(spark):
    return Fernet(spark, KEY_BYTES)


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory, fernet):
    folder = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(folder, fernet)
    return str(folder)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name in TABLE_SCHEMAS:
        write_table(folder, name, [])
    return str(folder)


@pytest.fixture(params=["sample", "odd", "empty"])
def data_dir(request):
    """Parametrize a test over the sample, edge-case and empty datasets."""
    dataset = request.param
    return (
        sample_dir()
        if dataset == "sample"
        else request.getfixturevalue(f"{dataset}_dir")
    )
