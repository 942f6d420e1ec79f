import pytest

from tests.odd_tables import write_dataset, write_edge_case_dataset
from tests.support import data_dir
from tillwash.session import build_session, temporary_settings

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

# Results must not depend on these settings. With coalescing off, even tiny groups span several tasks.
NON_DEFAULT_SPARK_CONF = {
    **NO_BROADCAST,
    "spark.sql.session.timeZone": "America/New_York",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def unfriendly(spark):
    with temporary_settings(spark, NON_DEFAULT_SPARK_CONF):
        yield


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request, spark):
    with temporary_settings(spark, NO_BROADCAST if request.param == "shuffle" else {}):
        yield request.param


@pytest.fixture(scope="session")
def small_dir():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_edge_case_dataset(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("empty"))
