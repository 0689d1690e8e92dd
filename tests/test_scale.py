"""Test physical plan properties that matter on a cluster but are not visible in query results."""

import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlake.analytics import queries
from campaignlake.feeds import ADS, CRM, FEEDS, WEB
from campaignlake.operators.joins import lookup_join
from campaignlake.plans import bronze, dimension, gold, silver
from campaignlake.session import run_concurrently
from campaignlake.sources.inputs import Inputs
from campaignlake.storage.lakehouse import Lakehouse
from campaignlake.storage.scratch import materialize, get_checkpoint_folder
from tests.builders import at, day, deliveries, hit
from tests.comparison import assert_same_rows, collect_rows

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_final_plan(df: DataFrame, capsys) -> str:
    df.collect()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


def get_stage_metrics(spark, job_group: str) -> list:
    """Return metrics for every completed stage in a job group. Spark evicts skipped stages early."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    context.listenerBus().waitUntilEmpty()
    store = context.statusStore()
    job_ids = tracker.getJobIdsForGroup(job_group)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    retained_stages = [
        store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
    completed_stages = [
        stage for stage in retained_stages if stage.status().name() == "COMPLETE"
    ]
    assert len(completed_stages) == sum(
        store.job(job_id).numCompletedStages() for job_id in job_ids
    )
    return completed_stages


def count_shuffled_rows(spark, job_group: str) -> int:
    """Return the total number of shuffle records written by a job group."""
    return sum(
        stage.shuffleWriteRecords() for stage in get_stage_metrics(spark, job_group)
    )


def make_large_web_events(event_ids: range) -> list[dict]:
    """Build web events whose size is dominated by a synthetic URL of 2000 random hex digits."""
    urls = {
        event_id: random.Random(event_id).randbytes(1000).hex()
        for event_id in event_ids
    }
    return [
        hit(str(event_id), at(1 + event_id % 5), page_url=url)
        for event_id, url in urls.items()
    ]


def test_silver_merge_shuffles_records_with_unique_keys_once(lake):
    spark = lake.spark
    for dt, event_ids in ((5, range(1000)), (6, range(980, 1980))):
        batch_df = deliveries(
            spark,
            WEB,
            make_large_web_events(event_ids) + make_large_web_events(event_ids[-10:]),
            day(dt),
        )
        spark.sparkContext.setJobGroup(job_group := f"{lake.root}/{dt}", "a load")
        silver.merge_records(
            lake, WEB, bronze.stamp_deliveries(batch_df, WEB), lake.campaigns.read()
        )
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        assert (
            0.95
            < sum(
                stage.shuffleWriteBytes()
                for stage in get_stage_metrics(spark, job_group)
            )
            / (1000 * 2000)
            < 1.2
        )
    assert dict(lake.silver(WEB).read().groupBy("_ingest_date").count().collect()) == {
        day(5): 980,
        day(6): 1000,
    }


def test_bronze_and_silver_compress_random_hex_to_about_half_size(lake):
    records_df = bronze.stamp_deliveries(
        deliveries(lake.spark, WEB, make_large_web_events(range(1000)), day(5)), WEB
    )
    bronze.load(lake, WEB, records_df)
    silver.merge_bronze(lake, WEB, [day(5)])
    for table in (lake.bronze(WEB), lake.silver(WEB)):
        assert table.read().count() == 1000
        assert (
            sum(file.stat().st_size for file in Path(table.path).rglob("*.parquet"))
            < 0.65 * 1000 * 2000
        )


def test_merge_shuffle_volume_is_nearly_independent_of_history_size(lake, configure):
    spark, shuffle_counts = lake.spark, {}

    def merge_batch(target: Lakehouse, event_ids: range, dt: int) -> None:
        batch_df = deliveries(
            spark,
            WEB,
            [hit(str(event_id), at(1 + event_id % 5)) for event_id in event_ids],
            day(dt),
        )
        silver.merge_records(
            target, WEB, bronze.stamp_deliveries(batch_df, WEB), lake.campaigns.read()
        )

    configure(NO_BROADCAST_CONF)
    for history_size in (2000, 20_000):
        target = Lakehouse.scratch(spark)
        merge_batch(target, range(history_size), 5)
        spark.sparkContext.setJobGroup(target.root, "the second load")
        merge_batch(target, range(-450, 50), 6)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        shuffle_counts[history_size] = count_shuffled_rows(spark, target.root)
        assert target.silver(WEB).read().count() == history_size + 450
    assert 500 < shuffle_counts[20_000] < 1.02 * shuffle_counts[2000]


@pytest.mark.parametrize(
    "mart", [gold.FUNNEL, gold.CAMPAIGN_ROI], ids=lambda mart: mart.name
)
def test_run_date_is_pushed_down_as_event_time_bounds(spark, awkward_dir, capsys, mart):
    inputs = Inputs(spark, awkward_dir)
    feed_dfs = {ADS: inputs.enriched(ADS), CRM: inputs.current(CRM)}
    mart.of_days([feed_dfs[feed] for feed in mart.feeds], [day(9)]).explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "GreaterThanOrEqual(stage_change_ts," in plan
        and "LessThanOrEqual(stage_change_ts," in plan
    )


def test_reports_from_silver_match_raw_inputs_without_deduplicating_again(
    empty_lake, awkward_dir, capsys
):
    spark = empty_lake.spark
    inputs = Inputs(empty_lake.spark, awkward_dir)

    def load_feed(feed) -> None:
        records_df = bronze.stamp_deliveries(inputs.deliveries(feed), feed)
        bronze.load(empty_lake, feed, records_df)
        silver.merge_records(empty_lake, feed, records_df, inputs.campaigns())

    def assert_same_results(name: str) -> None:
        assert_same_rows(
            *(
                collect_rows(getattr(queries, name)(spark, input_dir))
                for input_dir in (empty_lake.root, awkward_dir)
            )
        )

    dimension.load_campaigns(empty_lake, inputs.campaigns())
    run_concurrently(spark, load_feed, FEEDS)
    names = "campaign_full_funnel last_touch_attribution lead_cohort_funnel lead_stage_durations approx_heavy_hitters"
    run_concurrently(spark, assert_same_results, names.split())
    assert "Window" not in get_final_plan(
        queries.campaign_full_funnel(spark, empty_lake.root), capsys
    )


def test_lookup_join_splits_skewed_partition_between_aggregations_on_join_key(
    spark, configure, capsys
):
    configure(
        NO_BROADCAST_CONF
        | {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    facts_df = spark.range(0, 100_000, 1, 8).withColumn(
        "key", F.when(F.col("id") % 20 == 0, F.col("id")).otherwise(-1)
    )
    min_ids_df = facts_df.groupBy("key").agg(F.min("id").alias("first"))
    result_df = (
        lookup_join(facts_df, min_ids_df, ["key"])
        .groupBy("key")
        .agg(F.max(F.col("id") - F.col("first")))
    )
    assert "skew=true" in get_final_plan(result_df, capsys)


def test_duplicates_are_dropped_before_the_shuffle(spark, awkward_dir, capsys):
    plan = get_final_plan(Inputs(spark, awkward_dir).current(WEB), capsys)
    assert plan.count("Exchange") == 1
    assert "row_number(), 1, Partial" in plan.split("Exchange")[1]


def test_dimension_join_respects_broadcast_threshold(
    spark, awkward_dir, configure, capsys
):
    inputs = Inputs(spark, awkward_dir)
    assert "BroadcastHashJoin" in get_final_plan(inputs.enriched(WEB), capsys)
    configure(NO_BROADCAST_CONF)
    assert "Broadcast" not in get_final_plan(inputs.enriched(WEB), capsys)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, awkward_dir, capsys):
    queries.campaign_roi_weekly(spark, awkward_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(stage,closed_won)" in plan
    assert "owner_region" not in plan and "impressions" not in plan


@pytest.mark.parametrize(
    "query", [queries.web_sessionize, queries.last_touch_attribution]
)
def test_visitor_windows_are_partitioned_by_time_slice(
    spark, awkward_dir, capsys, query
):
    plan = get_final_plan(query(spark, awkward_dir), capsys)
    windows = [
        line for line in plan.splitlines() if "windowspecdefinition(visitor_id" in line
    ]
    assert windows and all("_slice" in window for window in windows)
    assert "Cartesian" not in plan and "NestedLoop" not in plan


def test_materialize_writes_to_checkpoint_dir(spark):
    assert all(
        get_checkpoint_folder(spark).removeprefix("file:") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_checkpoint_dir_is_required_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=context))
