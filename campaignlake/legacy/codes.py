"""Stage code mappings, CDC flags and row validation for the legacy CRM."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignlake.functions.text import ascii_upper

# Maps legacy stage codes to lakehouse stage names.
STAGE_BY_CODE = {
    "NEW": "new",
    "MQL": "mql",
    "SQL": "sql",
    "OPP": "opportunity",
    "WON": "closed_won",
    "LOST": "closed_lost",
}
INSERT, UPDATE, DELETE = "I", "U", "D"

RECORD_KEY = ("lead_id", "stage_code", "stage_change_ts")
RECORD_VALUE_COLUMNS = (
    "opportunity_id",
    "campaign_id",
    "deal_value_usd",
    "owner_region",
)
CDC_ORDER_COLUMNS = ("last_updated_dt", "row_id")


def standard_code() -> Column:
    """Return ``stage_code`` trimmed and uppercased."""
    return ascii_upper(F.trim("stage_code"))


def map_stage_code() -> Column:
    """Map ``stage_code`` to its lakehouse stage name, or null if the code is unknown."""
    stage_map = F.map_from_arrays(
        F.lit(list(STAGE_BY_CODE)), F.lit(list(STAGE_BY_CODE.values()))
    )
    return F.try_element_at(stage_map, standard_code())


def is_upsert() -> Column:
    return F.col("cdc_flag").isin(INSERT, UPDATE)


def split_rejects(changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split changes into (accepted, rejected), adding ``standard_code`` and ``reason`` to rejected rows only."""
    reason = F.when(F.col("lead_id").isNull(), "null_lead_id").when(
        map_stage_code().isNull(), "unknown_stage"
    )
    rejected = changes.filter(reason.isNotNull()).withColumns(
        {"standard_code": standard_code(), "reason": reason}
    )
    return changes.filter(reason.isNull()), rejected
