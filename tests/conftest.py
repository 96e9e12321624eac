import pytest

from kerbstone.session import build_session
from tests.odd_rows import write_edge_case_tables
from tests.support import get_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC "
            f"-Dderby.system.home={tmp_path_factory.mktemp('derby')}"
        ),
        # A time zone with daylight saving exposes unintended conversions of wall-clock times.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory):
    """Return a directory of the smallest input tables, each with hand-written edge cases added."""
    data_dir = tmp_path_factory.mktemp("odd_tables")
    write_edge_case_tables(get_data_dir("sf0.001"), data_dir)
    return str(data_dir)


@pytest.fixture
def configure(spark):
    """Override session settings for one test and restore them afterwards."""
    original_settings = {}

    def set_conf(key, value):
        original_settings.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_slices(configure):
    """Disable AQE coalescing so small shuffles keep multiple partitions, as large ones do."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture
def no_broadcast(configure):
    """Treat every table as too large to broadcast."""
    configure("spark.kerbstone.broadcastLimitBytes", "-1")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture
def spilling(spark):
    """Force sorts to spill to disk after a few hundred rows to simulate large inputs."""
    jvm_conf = spark._jvm.org.apache.spark.SparkEnv.get().conf()
    jvm_conf.set("spark.shuffle.spill.numElementsForceSpillThreshold", "500")
    yield
    jvm_conf.remove("spark.shuffle.spill.numElementsForceSpillThreshold")
