import re

import pytest
from pyspark.sql import DataFrameWriter

from tests import made_up
from tests.support import get_fixture_dir
from tipsmith.session import build_session
from tipsmith.sources.lake import Lake


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        # Use a time zone with daylight saving time to expose time-zone-dependent behavior.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "3g",
        "spark.log.level": "ERROR",
    }
    return build_session("local[*]", settings)


@pytest.fixture(scope="session")
def data_dir():
    return get_fixture_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_dir():
    return get_fixture_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd"), made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    tables = {
        name: table if name in made_up.STATIC_TABLES else table.slice(0, 0)
        for name, table in made_up.make_edge_case_tables().items()
    }
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), tables)


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def override_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def many_partitions(configure):
    """Disable AQE partition coalescing so small shuffles span several tasks, as large ones do."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.shuffle.partitions": 7,
        }
    )


@pytest.fixture
def whole_trip_shuffles(monkeypatch, capsys):
    """Record, for each Parquet write, how many shuffles in its plan carry full trip rows."""
    shuffle_counts = []
    original_write = DataFrameWriter.parquet

    def count_shuffles_and_write(writer, *args, **options):
        writer._df.explain("formatted")
        exchange_inputs = re.findall(
            r"\) Exchange\nInput (.*)", capsys.readouterr().out
        )
        shuffle_counts.append(
            sum("driver_pay" in columns for columns in exchange_inputs)
        )
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", count_shuffles_and_write)
    return shuffle_counts
