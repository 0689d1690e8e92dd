"""Gold layer: write date-partitioned marts and refresh them incrementally."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlake.feeds import ADS, CRM, EMAIL, WEB, Feed
from campaignlake.functions.dates import Days, normalize_run_dates
from campaignlake.functions.numbers import total
from campaignlake.operators.joins import stack
from campaignlake.plans import marts
from campaignlake.plans.compaction import compact
from campaignlake.session import run_concurrently
from campaignlake.storage.lakehouse import Lakehouse
from campaignlake.storage.table import Table


@dataclass(frozen=True)
class MartDefinition:
    """A gold table, with its input feeds in ``build`` argument order and the column summed for its control total."""

    name: str
    feeds: tuple[Feed, ...]
    build: Callable[..., DataFrame]
    control_column: str

    def table(self, lake: Lakehouse) -> Table:
        input_tables = tuple(lake.silver(feed).name for feed in self.feeds)
        return lake.table(
            f"gold.{self.name}", partition_by="metric_date", inputs=input_tables
        )

    def read(self, lake: Lakehouse) -> DataFrame:
        """Read the mart, or return an empty DataFrame if it has not been built yet."""
        table = self.table(lake)
        return (
            table.read()
            if table.exists()
            else self.build(*[lake.silver(feed).read(()) for feed in self.feeds])
        )

    def of_days(
        self, input_dfs: Sequence[DataFrame], days: Sequence[date]
    ) -> DataFrame:
        """Filter the inputs to the given event dates and build the mart from them."""
        feed_inputs = zip(self.feeds, input_dfs, strict=True)
        return self.build(
            *(df.filter(feed.happened_on(days)) for feed, df in feed_inputs)
        )

    def store(
        self, lake: Lakehouse, input_dfs: Sequence[DataFrame], days: Days | None = None
    ) -> Table:
        """Build the mart from the inputs and overwrite the partitions for ``days``, or the whole table by default."""
        days = None if days is None else normalize_run_dates(days)
        table = self.table(lake)
        table.replace(
            self.of_days(input_dfs, days) if days else self.build(*input_dfs), days
        )
        return table


CAMPAIGN_ROI = MartDefinition(
    "campaign_roi_daily", (ADS, CRM), marts.campaign_roi, "spend_usd"
)
FUNNEL = MartDefinition(
    "funnel_conversion_by_stage", (CRM,), marts.funnel_by_stage, "lead_count"
)
CHANNEL_PERFORMANCE = MartDefinition(
    "attribution_channel_performance",
    (WEB,),
    marts.channel_performance,
    "goal_completions",
)
EMAIL_ENGAGEMENT = MartDefinition(
    "email_engagement_summary", (EMAIL,), marts.email_engagement, "send"
)
MARTS = (CAMPAIGN_ROI, FUNNEL, CHANNEL_PERFORMANCE, EMAIL_ENGAGEMENT)


def refresh_marts(
    lake: Lakehouse, days: Days, mart_definitions: Sequence[MartDefinition] = MARTS
) -> None:
    """Rebuild the given date partitions from silver, including any that are now empty, and compact them."""
    days = normalize_run_dates(days)

    def refresh_mart(mart: MartDefinition) -> None:
        table = mart.store(
            lake, [lake.silver(feed).read(days) for feed in mart.feeds], days
        )
        compact(table, partitions=days)

    run_concurrently(lake.spark, refresh_mart, mart_definitions)


def refresh_stale_days(
    lake: Lakehouse, mart_definitions: Sequence[MartDefinition] = MARTS
) -> int:
    """Rebuild partitions whose silver data changed since the last refresh, including late-arriving and moved records.

    Each mart commits the silver versions it has processed atomically with its data, so after a partial
    failure the next run picks up the remaining stale partitions. Returns the number of rows written.
    """

    def refresh_mart(mart: MartDefinition) -> int:
        table = mart.table(lake)
        sources = [lake.silver(feed) for feed in mart.feeds]
        base_version = table.version()
        source_versions = {source.name: source.version().version for source in sources}
        days: set[date] = set()
        for source in sources:
            days |= source.changed_partitions(base_version.marks.get(source.name, -1))
        if not days:
            return 0
        table.replace(
            mart.build(*[source.read(days) for source in sources]),
            days,
            marks=source_versions,
            base=base_version,
        )
        return table.read(days).count()

    return sum(run_concurrently(lake.spark, refresh_mart, mart_definitions))


def compute_control_totals(lake: Lakehouse) -> DataFrame:
    """Return ``row_count`` and the control column's ``total`` for each stored mart and day."""
    control_values_df = stack(
        mart.read(lake).select(
            F.lit(mart.name).alias("mart"),
            "metric_date",
            F.col(mart.control_column).cast("double").alias("value"),
        )
        for mart in MARTS
    )
    return control_values_df.groupBy("mart", "metric_date").agg(
        F.count("*").alias("row_count"), total("value").alias("total")
    )
