"""Default data-quality rules for each feed, which can be overridden by configuration."""

from collections.abc import Mapping, Sequence

from campaignlake.feeds import ADS, CRM, EMAIL, EMAIL_EVENT_TYPES, LEAD_STAGES, WEB
from campaignlake.quality.rules import (
    AllowedValues,
    Freshness,
    InRange,
    ForeignKey,
    NotNull,
    Rule,
    Unique,
)

type Catalog = Mapping[str, Sequence[Rule]]

CAMPAIGN_TABLE = "dim_campaign"

# Agreed daily spend range, freshness threshold and allowed values, followed by the rules for each feed.
SPEND_IN_RANGE = InRange("spend_usd", min=0, max=1_000_000)
WEB_IS_FRESH = Freshness("event_ts", max_lag_hours=3)
STAGE_IS_KNOWN = AllowedValues("stage", LEAD_STAGES)
EMAIL_TYPE_IS_KNOWN = AllowedValues("event_type", EMAIL_EVENT_TYPES)
CAMPAIGN_IS_KNOWN = ForeignKey("campaign_id", CAMPAIGN_TABLE)

DEFAULT_CATALOG: Catalog = {
    ADS.name: (NotNull(ADS.required), Unique(ADS.key), SPEND_IN_RANGE),
    WEB.name: (NotNull(WEB.required), Unique(WEB.key), WEB_IS_FRESH),
    CRM.name: (NotNull(CRM.required), STAGE_IS_KNOWN, CAMPAIGN_IS_KNOWN),
    EMAIL.name: (NotNull(EMAIL.required), EMAIL_TYPE_IS_KNOWN),
}

_RULE_TYPES = {
    rule_type.name: rule_type
    for rule_type in (NotNull, Unique, InRange, AllowedValues, ForeignKey, Freshness)
}


def build_rule(rule: str, **settings) -> Rule:
    """Build a rule of the type named ``rule``. Raises ``ValueError`` for an unknown type or unsupported action."""
    if rule not in _RULE_TYPES:
        raise ValueError(f"{rule!r} is not one of the rules {sorted(_RULE_TYPES)}")
    instance = _RULE_TYPES[rule](**settings)
    if instance.action not in instance.actions:
        raise ValueError(
            f"the action of {rule} must be one of {instance.actions}, not {instance.action!r}"
        )
    return instance
