import numpy as np
import pytest
from pyspark.sql import SparkSession
from tests.support import sample_dir, settings, table
from tocsin.functions import clock
from tocsin.plans.panel import panel_core
from tocsin.sources import store


def pytest_addoption(parser):
    parser.addoption(
        "--sample",
        default="sf0.001",
        help="the sample data set in TEST_DATA_DIR to test on",
    )
    parser.addoption(
        "--full-size",
        action="store_true",
        help="also run the longest model jobs with all their trees",
    )


@pytest.fixture(scope="session")
def spark():
    """Create a session whose time zone has different DST transition dates than the data's; this must not affect results.

    Implicit cross joins are disabled so that a join without a condition fails at any step of a job.
    """
    session = (
        SparkSession.builder.master("local[*]")
        .appName("tocsin-tests")
        .config("spark.sql.shuffle.partitions", 8)
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.crossJoin.enabled", False)
        .config("spark.sql.codegen.cache.maxEntries", 2000)
        .config("spark.python.sql.dataFrameDebugging.enabled", False)
        .config("spark.driver.memory", "8g")
        .config("spark.ui.enabled", False)
        .config("spark.ui.showConsoleProgress", False)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    store.ensure_checkpoint_dir(session)
    return session


@pytest.fixture
def many_slices(spark):
    """Disable AQE partition coalescing so that small inputs span multiple partitions, as large inputs would."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture
def store_dir(tmp_path):
    return str(tmp_path / "with space")


@pytest.fixture(scope="session")
def sample(pytestconfig):
    return sample_dir(pytestconfig.getoption("--sample"))


@pytest.fixture(scope="session")
def panel(spark, sample):
    return panel_core(spark, sample)


@pytest.fixture(scope="session")
def planted(spark):
    """Build a small synthetic panel where alarms depend on the prior hour and ``signal``, not ``noise`` or ``constant``."""
    rng, rows = np.random.default_rng(11), []
    for region in range(3):
        alarm = 0
        for hour in range(480_000, 480_600):
            prev_alarm, signal = alarm, rng.normal()
            alarm = int(rng.logistic() < -2.5 + 3 * prev_alarm + 2 * signal)
            rows.append(
                (
                    region,
                    clock.utc_datetime(hour),
                    alarm,
                    [prev_alarm],
                    50 + 10 * signal,
                    rng.random(),
                    7.0,
                )
            )
    schema = """
        region_id bigint, utc_hour timestamp, alarm int, alarm_status_lags array<int>,
        signal double, noise double, constant double
    """
    return table(spark, rows, schema).checkpoint()
