import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from campaignlake.plans.dimension import load_campaigns
from campaignlake.schemas import create_small_dataframe
from campaignlake.session import build_session
from campaignlake.sources.inputs import CAMPAIGNS_SCHEMA
from campaignlake.storage.lakehouse import Lakehouse
from tests.awkward import generate_edge_case_tables, write_tables

# The tests run thousands of tiny jobs, so fast JIT compilation matters more than peak performance.
# Without Hadoop's native library, every local file spawns a chmod process, which VFORK launches faster.
FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Djdk.lang.Process.launchMechanism=VFORK"


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a SparkSession in a non-UTC time zone to expose any dependence on the session time zone."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=7)
    )


@pytest.fixture
def empty_lake(spark, tmp_path) -> Lakehouse:
    return Lakehouse(spark, str(tmp_path / "lake"))


@pytest.fixture
def lake(empty_lake) -> Lakehouse:
    """Return a lakehouse seeded with only the 'search' and 'social' campaigns."""
    campaigns = [
        {
            "campaign_id": "search",
            "campaign_name": "Search",
            "channel_type": "paid_search",
        },
        {
            "campaign_id": "social",
            "campaign_name": "Social",
            "channel_type": "paid_social",
        },
    ]
    load_campaigns(
        empty_lake,
        create_small_dataframe(empty_lake.spark, campaigns, CAMPAIGNS_SCHEMA),
    )
    return empty_lake


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)
