"""Lakehouse configuration: additional feeds, data-quality rules and the quarantine alert threshold."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from pathlib import Path
from typing import Self

from campaignlake.feeds import FEEDS_BY_NAME, Feed, UnknownSourceError
from campaignlake.quality.catalog import DEFAULT_CATALOG, Catalog, build_rule
from campaignlake.quality.rules import Rule
from campaignlake.schemas import (
    BOOLEAN,
    DATE,
    DOUBLE,
    INT,
    LONG,
    TEXT,
    TIMESTAMP,
    build_schema,
)

QUARANTINE_ALERT_PERCENT = 2

_FIELD_TYPES = {
    dtype.simpleString(): dtype
    for dtype in (TEXT, BOOLEAN, INT, LONG, DOUBLE, DATE, TIMESTAMP)
}
# Columns added by the pipeline. Names starting with an underscore are also reserved.
_RESERVED_COLUMNS = {
    "dt",
    "file_name",
    "line_no",
    "line",
    "reason",
    "landed_at",
    "event_date",
    "campaign_name",
    "channel_type",
}


@dataclass(frozen=True)
class Config:
    feeds: Mapping[str, Feed] = field(default_factory=lambda: FEEDS_BY_NAME)
    rules: Catalog = field(default_factory=lambda: DEFAULT_CATALOG)
    quarantine_alert_percent: float = QUARANTINE_ALERT_PERCENT

    @classmethod
    def of(cls, settings: Mapping) -> Self:
        """Build a configuration from a mapping with three optional sections.

        ``feeds`` adds sources by name, each with its ``fields`` and their types, its ``key``, and
        optionally ``required``, ``file_format``, ``event_time`` and ``campaign_column``. ``rules``
        replaces the built-in catalog with a list of entries per source, each holding the rule type in
        ``rule`` plus that type's parameters. ``alerting`` may set ``quarantine_ratio_threshold_pct``.
        """
        custom_feeds = {
            name: _build_feed(name, **spec)
            for name, spec in settings.get("feeds", {}).items()
        }
        rules = {
            source: [build_rule(**spec) for spec in specs]
            for source, specs in settings.get("rules", {}).items()
        }
        threshold_pct = settings.get("alerting", {}).get(
            "quarantine_ratio_threshold_pct", QUARANTINE_ALERT_PERCENT
        )
        return cls(
            FEEDS_BY_NAME | custom_feeds,
            rules if "rules" in settings else DEFAULT_CATALOG,
            threshold_pct,
        )

    @classmethod
    def load(cls, path: str) -> Self:
        """Load a configuration from a JSON or YAML file. YAML requires PyYAML."""
        text = Path(path).read_text(encoding="utf-8")
        if path.endswith((".yaml", ".yml")):
            import yaml

            return cls.of(yaml.safe_load(text))
        return cls.of(json.loads(text))

    def feed(self, source_name: str) -> Feed:
        """Return the feed for a source name, or raise ``UnknownSourceError`` if it is not registered."""
        if source_name not in self.feeds:
            raise UnknownSourceError(
                f"{source_name!r} is not one of the feeds {sorted(self.feeds)}"
            )
        return self.feeds[source_name]

    def rules_to(self, action: str, feed: Feed) -> list[Rule]:
        """Return the feed's rules that have the given action."""
        return [rule for rule in self.rules.get(feed.name, ()) if rule.action == action]


def _build_feed(
    name: str,
    fields: Mapping[str, str],
    key: Sequence[str],
    required: Sequence[str] = (),
    file_format: str | None = None,
    event_time: str | None = None,
    campaign_column: str | None = None,
) -> Feed:
    """Validate a config entry and build its feed. Key and event-time columns are always required."""
    if invalid_columns := [
        col
        for col in fields
        if col in _RESERVED_COLUMNS or not col.isidentifier() or col.startswith("_")
    ]:
        raise ValueError(f"{name} cannot have fields named {invalid_columns}")
    if unknown_types := set(fields.values()) - set(_FIELD_TYPES):
        raise ValueError(
            f"{sorted(unknown_types)} are not among the types {sorted(_FIELD_TYPES)}"
        )
    required = tuple(dict.fromkeys(filter(None, [*required, *key, event_time])))
    if not key or not {*required, campaign_column} <= {*fields, None}:
        raise ValueError(
            f"{name} needs a key, and every column that it names must be one of its fields"
        )
    schema = build_schema(
        **{col: _FIELD_TYPES[type_name] for col, type_name in fields.items()}
    )
    return Feed(
        name, file_format, schema, required, tuple(key), event_time, campaign_column
    )
