"""Generate small input tables with a high density of edge cases.

All rows, addresses and malformed lines are synthetic. Values are drawn from short lists and
timestamps from a coarse grid, so that nulls, ties, duplicate keys and boundary values are frequent.
"""

import json
import random
from datetime import timedelta
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from campaignlake.feeds import (
    ADS,
    CRM,
    EMAIL,
    EMAIL_EVENT_TYPES,
    FEEDS,
    LEAD_STAGES,
    ONLINE_DEALS,
    WEB,
)
from campaignlake.sources import inputs
from tests.builders import EMAIL_HEADER, serialize_record, at, day

SCHEMAS = {
    feed.name: inputs.build_delivery_schema(feed) for feed in (*FEEDS, ONLINE_DEALS)
} | {
    "landing_lines": inputs.LINES_SCHEMA,
    "dim_campaign": inputs.CAMPAIGNS_SCHEMA,
    "campaign_changes": inputs.CAMPAIGN_CHANGES_SCHEMA,
    "legacy_lead_opportunity": inputs.LEGACY_CRM_SCHEMA,
    "active_sources": inputs.CONTROL_SCHEMA,
    "audit_log": inputs.AUDIT_EVENTS_SCHEMA,
    "backfill_audit_log": inputs.AUDIT_EVENTS_SCHEMA,
    "table_history": inputs.COMMITS_SCHEMA,
}

DAYS = (8, 9, 10, 16, 17, 19, 22, 23, 24)
CAMPAIGN_IDS = ("c1", "c1", "c2", "c3", "c4", "c5", "C1", " c1", "", "absent", None)
VISITORS = (
    ("busy",) * 12
    + tuple(f"v{i}" for i in range(20))
    + ("", "V1", "é", "😀", "～", None)
)
EMAIL_ADDRESSES = (
    " Ann@Example.TEST ",
    "É😀@b.test",
    "😀@b",
    "@b",
    "a@",
    "a@b@c",
    "a\n@b",
    "",
    None,
)
TIMESTAMP_STRINGS = (
    "2025-03-09T01:00:00Z",
    "2025-03-09T03:00:00+02:00",
    "2025-03-08T20:00:00.5-05:00",
    "?",
)
SOURCES = (*(feed.name for feed in FEEDS), "other", None)


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write all input tables as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    generator = _EdgeCaseGenerator(seed)
    record_factories = {
        ADS: generator.ad,
        WEB: generator.hit,
        CRM: generator.stage_change,
        EMAIL: generator.mail,
    }
    tables = {
        feed.name: generator.delivered(record_factory, 500)
        for feed, record_factory in record_factories.items()
    }
    return tables | {
        "landing_lines": [
            line for item in record_factories.items() for line in generator.files(*item)
        ]
        + generator.receipts(),
        "dim_campaign": [
            generator.campaign(campaign_id)
            for campaign_id in ("c1", "c2", "c3", "c4", "c5", "", "unused")
        ],
        "campaign_changes": [
            generator.campaign_change(change_id) for change_id in range(12)
        ],
        "legacy_lead_opportunity": [
            generator.legacy_change(row_id) for row_id in range(500)
        ],
        "active_sources": [
            generator.control(source_name) for source_name in SOURCES * 2
        ],
        "audit_log": [
            event
            for _ in range(150)
            for event in [generator.audit_event()] * generator.pick(1, 1, 2)
        ],
        "table_history": [
            commit
            for table_index in range(14)
            for commit in generator.commits(table_index)
        ],
    }


class _EdgeCaseGenerator(random.Random):
    def pick(self, *options):
        return self.choice(options)

    def mostly(self, value):
        return value if self.random() > 0.04 else None

    def moment(self):
        return at(
            self.choice(DAYS),
            self.pick(0, 0, 0.5, 1, 1.25, 3, 12, 23.5),
            microseconds=self.pick(0, 0, 0, 1, -1),
        )

    def ad(self) -> dict:
        return {
            "campaign_id": self.choice(CAMPAIGN_IDS),
            "channel": self.mostly(
                self.pick(
                    "google_ads", "google_ads", "google_ads", "meta_ads", "META_ADS"
                )
            ),
            "report_date": self.mostly(day(self.randint(6, 24))),
            "impressions": self.pick(
                0, None, 200_000, 2_000_000_000, self.randint(1, 999)
            ),
            "clicks": self.mostly(self.pick(1, 2_000_000_000, self.randint(0, 99))),
            "spend_usd": self.mostly(
                self.pick(0.0, -2.675, 1e6, 1e6 + 0.01, *[1.005, 0.1, 20.0, 35.5] * 6)
            ),
            "conversions": self.pick(0, None, 1, 1, -1, 8),
            "currency": self.pick("USD", None),
        }

    def hit(self) -> dict:
        visitor_id = self.choice(VISITORS)
        return {
            "event_id": self.mostly(f"e{self.randrange(600)}"),
            "visitor_id": visitor_id,
            "session_id": self.pick(
                None,
                "",
                f"s{self.randrange(150)}",
                *[f"{visitor_id}/{self.randrange(4)}"] * 3,
            ),
            "event_ts": self.mostly(self.moment()),
            "event_type": self.pick(
                "page_view",
                "page_view",
                "page_view",
                "goal_completion",
                "GOAL_COMPLETION",
                None,
            ),
            "page_url": self.pick(
                "/", "/a?x#y", "/a#y?x", "/A", "?", "", None, f"/p{self.randrange(15)}"
            ),
            "utm_campaign_id": self.choice(CAMPAIGN_IDS),
            "utm_channel": self.pick("email", None),
            "country_code": self.pick("email", None),
        }

    def stage_change(self) -> dict:
        return {
            "lead_id": self.mostly(
                self.pick(
                    "busy", "", f"l{self.randrange(60)}", f"l{self.randrange(60)}"
                )
            ),
            "opportunity_id": self.pick("o", None),
            "campaign_id": self.choice(CAMPAIGN_IDS),
            "stage": self.mostly(
                self.pick(*LEAD_STAGES, *LEAD_STAGES, "NEW", " mql", "")
            ),
            "stage_change_ts": self.mostly(self.moment()),
            "deal_value_usd": self.pick(None, 0.0, -50.0, 100.25),
            "owner_region": self.pick("NA", "NA", " NA ", "na", None),
        }

    def mail(self) -> dict:
        return {
            "engagement_id": self.mostly(f"m{self.randrange(600)}"),
            "email_campaign_id": self.mostly(self.pick("news", "news", "offer", "")),
            "visitor_id": self.choice(VISITORS),
            "event_type": self.pick(
                *EMAIL_EVENT_TYPES, "send", "click", "Open", "open, twice", None
            ),
            "event_ts": self.mostly(self.moment()),
            "linked_ad_campaign_id": self.choice(CAMPAIGN_IDS),
        }

    def delivered(self, record_factory, num_records: int) -> list[dict]:
        rows = []
        for arrival_no in self.sample(range(num_records * 3), num_records):
            landed_at = at(self.choice(DAYS), self.pick(0, 3, 3.5, 4, 15, 23.5))
            row = record_factory() | {
                "dt": landed_at.date(),
                "landed_at": landed_at,
                "arrival_no": arrival_no,
            }
            rows += [row] * self.pick(1, 1, 1, 1, 2)
        return rows

    def files(self, feed, record_factory):
        for dt in (day(40), day(41)):
            for file_name in ("a.txt", "B 1+1=50%.txt", "_hidden"):
                lines = [
                    self.line(feed, record_factory())
                    for _ in range(self.pick(1, 30, 30))
                ]
                for line_no, line in enumerate(
                    [self.pick(EMAIL_HEADER, "")] * (feed is EMAIL) + lines, start=1
                ):
                    yield {
                        "source_name": feed.name,
                        "dt": dt,
                        "file_name": file_name,
                        "line_no": line_no,
                        "line": line,
                    }
        yield {
            "source_name": feed.name,
            "dt": day(42),
            "file_name": "blank",
            "line_no": 1,
            "line": " ",
        }

    def line(self, feed, record: dict) -> str:
        if self.random() < 0.1:
            record[feed.event_time] = self.pick("soon", "2025-02-30 00:00:00", 17)
        if feed.file_format == "json":
            line = serialize_record(
                record | self.pick({}, {}, {"Extra": {feed.key[0]: 1}})
            )
            return self.pick(
                *[line] * 12,
                line[:-9],
                f"{line} x",
                f"{line}{line}",
                f"[{line}]",
                "{}",
                "null",
                "  ",
            )
        cells = [
            str(value or "") for value in json.loads(serialize_record(record)).values()
        ]
        line = ",".join(
            f'"{cell}"' if "," in cell or self.random() < 0.2 else cell
            for cell in cells
        )
        return self.pick(*[line] * 12, f"{line},", "a,b", EMAIL_HEADER, "")

    def receipts(self) -> list[dict]:
        def generate_line() -> str:
            record = {
                "receipt": self.pick("", "R", None, *"abcdefr"),
                "shown": self.pick(True, False, None),
            }
            return self.pick(
                *[serialize_record(record)] * 4,
                serialize_record(record | {"shown": "perhaps"}),
                serialize_record(record)[:-1],
                " ",
            )

        line_keys = product(
            ["push_notification_receipts"], (day(40), day(41)), "ab", range(1, 15)
        )
        return [
            dict(zip(inputs.LINES_SCHEMA.names, (*key, generate_line()), strict=True))
            for key in line_keys
        ]

    def campaign(self, campaign_id: str | None) -> dict:
        return {
            "campaign_id": campaign_id,
            "campaign_name": self.pick("Spring", "Früh", "unattributed", None),
            "channel_type": self.pick(
                "paid_search", "paid_social", "paid_social", "direct", None
            ),
            "budget_usd": self.pick(0.0, None, 21.01, 100.0),
            "start_date": self.pick("2025-03-09", "2025-03-09", "2025-03-17", None),
            "end_date": self.pick(
                "2025-03-16", "2025-03-17", "2025-03-22", "2025-02-30", "open"
            ),
        }

    def campaign_change(self, change_id: int) -> dict:
        row_image = self.campaign(self.choice(CAMPAIGN_IDS))
        return row_image | {
            "change_id": change_id,
            "changed_at": self.pick(at(1), at(2), None),
        }

    def legacy_change(self, row_id: int) -> dict:
        return self.stage_change() | {
            "row_id": row_id,
            "stage_code": self.pick(
                "NEW",
                "new ",
                " Mql",
                "SQL",
                "ſql",
                "OPP",
                "WON",
                "LOST",
                "HOLD",
                "",
                None,
            ),
            "contact_email": self.choice(EMAIL_ADDRESSES),
            "notes": self.pick("  two\nlines ", "\ttab", "", None),
            "cdc_flag": self.pick("I", "I", "U", "U", "D", "i", None),
            "last_updated_dt": self.mostly(self.moment()),
        }

    def control(self, source_name: str | None) -> dict:
        file_format = self.pick("json", "csv", None)
        return {
            "source_name": source_name,
            "file_format": file_format,
            "is_active": self.pick(1, 1, 0, None),
        }

    def audit_event(self) -> dict:
        return {
            "event_ts": self.choice(TIMESTAMP_STRINGS),
            "job_name": "ingest_source",
            "activity": self.pick("bronze", "silver"),
            "status": self.pick("STARTED", "SUCCEEDED", "FAILED", "failed"),
            "row_count": self.pick(None, 0, 5),
            "run_id": f"r{self.randrange(25)}",
            "source_name": self.choice(SOURCES),
            "run_date": self.mostly(day(self.pick(*DAYS, 30))),
        }

    def commits(self, index: int) -> list[dict]:
        def table_name(i: int) -> str:
            return f"unit{i}.{('bronze', 'silver', 'gold')[i % 3]}.{SOURCES[i % 5]}"

        input_tables = [
            table_name(index),
            table_name(index + 1),
            table_name(index + 1),
            table_name(self.randrange(16)),
            None,
        ]
        return [
            {
                "table_name": table_name(index),
                "version": version,
                "committed_at": at(8)
                + timedelta(
                    microseconds=self.pick(-1, 0, 1), days=self.pick(0, 0, -9, 9)
                ),
                "operation": self.pick("MERGE", "WRITE", "OPTIMIZE", "VACUUM"),
                "user_name": self.pick("loader", "", None),
                "input_tables": self.pick(
                    None, [], self.sample(input_tables, 3), self.sample(input_tables, 2)
                ),
            }
            for version in self.sample(range(20), self.pick(1, 3, 8))
        ]
