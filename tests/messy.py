"""Generate small synthetic raw tables with far more dirty values, ties and boundary dates than real data.

Foreign keys are skewed: one account and one subscription each receive about a third of the references.
"""

import csv
import io
import random
from datetime import date, datetime, timedelta

from churnloom.functions.fields import MISSING_TOKENS
from churnloom.schemas import SOURCE_TABLES

_PADDING = [" ", "\t", "\n", "\r\n", "\xa0", "\u3000", "  "]
_ANCHOR_DATES = "2023-11-30 2024-02-29 2024-03-10 2024-05-29 2024-09-01 2024-12-01 2025-01-29 2025-03-01".split()
_DAY_OFFSETS = [
    0,
    0,
    0,
    0,
    1,
    -1,
    7,
    -7,
    8,
    -8,
    28,
    30,
    -30,
    31,
    -31,
    -60,
    -61,
    90,
    -90,
    91,
    -91,
    92,
    180,
    181,
    -721,
]
_MALFORMED_DATES = [
    "pending",
    "2024-02-30",
    "17/03/2024",
    "2024-1-5",
    "2024-01",
    "2024-01-05x",
    "2024-01-05 24:00:00",
]
_NAMES = [
    'Acme, "North"',
    "Zé 工房",
    "back\\slash\\",
    "NA",
    "null",
    "two\nlines",
    "cr\r\nlf",
    "lone\rcr",
    "#1",
    '""',
]
_COMMENTS = [
    "too expensive",
    "Budget was cut",
    "no API",
    "très cher 🙂",
    'a "rival", cheaper',
    "C:\\exports\\",
    "ok",
    "NA",
]


class _MessyDataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def pick(self, *options):
        return self.random.choice(options)

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def padded(self, text: str) -> str:
        return (
            self.pick("", *_PADDING) + text + self.pick("", *_PADDING)
            if self.chance(0.15)
            else text
        )

    def text(self, *options: str) -> str | None:
        return (
            self.pick(None, "", *_PADDING)
            if self.chance(0.08)
            else self.padded(self.pick(*options))
        )

    def category(self, *options: str) -> str | None:
        return self.text(
            self.pick(str, str, str.upper, str.lower, str.title)(self.pick(*options))
        )

    def flag(self, probability: float = 0.4) -> bool | None:
        return None if self.chance(0.12) else self.chance(probability)

    def amount(self, *options: float) -> float | None:
        return (
            self.pick(None, float("nan")) if self.chance(0.12) else self.pick(*options)
        )

    def key(self, prefix: str, num_keys: int) -> str:
        return self.padded(
            f"{prefix}-{0 if self.chance(1 / 3) else self.random.randrange(num_keys)}"
        )

    def real_day(self) -> date:
        return date.fromisoformat(self.pick(*_ANCHOR_DATES)) + timedelta(
            self.pick(*_DAY_OFFSETS)
        )

    def day(self, *time_suffixes: str, around: date | None = None) -> str | None:
        day = (
            around + timedelta(self.pick(-1, 0, 0, 1, 7, 30, 91, 92))
            if around
            else self.real_day()
        )
        return self.text(
            self.pick(*_MALFORMED_DATES)
            if self.chance(0.05)
            else f"{day}{self.pick(*time_suffixes or [''])}"
        )

    def account(self, index: int) -> dict:
        return {
            "account_id": f"A-{index}",
            "account_name": self.text(*_NAMES),
            "industry": self.category(
                "DevTools", "e-commerce", "b2b  services", "énergie"
            ),
            "country": self.category("US", "de", "NA"),
            "signup_date": self.day(),
            "referral_source": self.category("organic", "ads", "partner"),
            "plan_tier": self.category("Basic", "Basic", "Pro", "Enterprise", "Free"),
            "seats": self.pick(None, 0, 10, 11, 50, 51, 200, 201),
            "is_trial": self.flag(),
            "churn_flag": self.flag(),
        }

    def subscription(self, index: int) -> dict:
        base_date = self.real_day()
        return {
            "subscription_id": f"S-{index}",
            "account_id": self.key("A", 160),
            "start_date": self.day(around=base_date),
            "end_date": self.pick(None, self.day(), self.day(around=base_date)),
            "plan_tier": self.category("Basic", "Pro", "Enterprise", "Legacy"),
            "seats": self.pick(None, 1, 5),
            "mrr_amount": self.amount(
                0.0, -24.0, 0.1, 0.2, 0.3, 57.5, 57.5, 139.9, 118635.21
            ),
            "arr_amount": self.amount(0.0, 690.0, 1678.8),
            "is_trial": self.flag(),
            "upgrade_flag": self.flag(),
            "downgrade_flag": self.flag(0.2),
            "churn_flag": self.flag(),
            "billing_frequency": self.category("monthly", "annual", "annual", "weekly"),
            "auto_renew_flag": self.flag(0.7),
        }

    def usage(self, index: int) -> dict:
        return {
            "usage_id": f"U-{index}",
            "subscription_id": self.key("S", 520),
            "usage_date": self.day(),
            "feature_name": self.category(
                "board", "board", "chat", "export", "Édition", "api", "api_v2"
            ),
            "usage_count": self.pick(None, 0, 1, 7, 60),
            "usage_duration_secs": self.pick(None, 0, 30, 1_536_400),
            "error_count": self.pick(None, 0, 0, 0, 1, self.random.randrange(5000)),
            "is_beta_feature": self.flag(),
        }

    def ticket(self, index: int) -> dict:
        base_date = self.real_day()
        time_suffixes = ["", " 00:00:00", " 02:30:00", "T06:00:00", " 23:59:59"]
        return {
            "ticket_id": f"T-{index}",
            "account_id": self.key("A", 160),
            "submitted_at": self.day(*time_suffixes, around=base_date),
            "closed_at": self.day(*time_suffixes, around=base_date),
            "resolution_time_hours": self.amount(0.25, 1.005, 2.675, 16.75, 300.0),
            "priority": self.category("low", "medium", "high", "urgent", "p0"),
            "first_response_time_minutes": self.pick(None, 0, 1, 38, 2527),
            "satisfaction_score": self.amount(None, 0.0, 1.0, 3.0, 4.0, 5.0, 5.5),
            "escalation_flag": self.flag(),
        }

    def churn_event(self, index: int) -> dict:
        return {
            "churn_event_id": f"C-{index}",
            "account_id": self.key("A", 160),
            "churn_date": self.day(),
            "reason_code": self.category("features", "budget", "support", "unknown"),
            "refund_amount_usd": self.amount(0.0, 48.79, 106.85),
            "preceding_upgrade_flag": self.flag(),
            "preceding_downgrade_flag": self.flag(),
            "is_reactivation": self.flag(),
            "feedback_text": self.category(
                self.pick(*_COMMENTS), "\n".join(self.random.sample(_COMMENTS, 2))
            ),
        }

    def log(self, row_factory, num_rows: int) -> list[dict]:
        """Generate event rows in random order, including duplicate IDs and exact duplicates."""
        rows = [
            row_factory(self.random.randrange(4 * num_rows)) for _ in range(num_rows)
        ]
        rows += self.random.choices(rows, k=num_rows // 10)
        return self.random.sample(rows, len(rows))

    def feed(self, row_factory, num_keys: int, num_changes: int) -> list[dict]:
        """Generate out-of-order CDC records with timestamp ties, duplicates and no-op updates."""
        last_rows, changes = {}, []
        for update_id in range(num_changes):
            index = 0 if self.chance(1 / 3) else self.random.randrange(num_keys)
            row = (
                last_rows[index]
                if index in last_rows and self.chance(0.5)
                else row_factory(index)
            )
            last_rows[index] = row
            key_column = next(iter(row))
            changed_at = datetime(2025, 3, 1) + timedelta(
                hours=(update_id + self.pick(0, 0, -40)) // 4
            )
            cdc_metadata = {
                "update_id": 3 * update_id,
                "changed_at": changed_at,
                "is_deleted": self.chance(0.15),
            }
            changes.append(
                cdc_metadata | row | {key_column: self.padded(row[key_column])}
            )
        changes += self.random.choices(changes, k=num_changes // 10)
        return self.random.sample(changes, len(changes))

    def csv_record(self, row: dict) -> str | None:
        if self.chance(0.03):
            return self.pick(None, "")
        dirty_values = [
            *MISSING_TOKENS,
            "4.0",
            "4.5",
            "1e3",
            " 4",
            "word",
            "TRUE",
            "yes",
            "99999999999999999999",
        ]
        fields = [
            self.pick(*dirty_values) if self.chance(0.02) else value
            for value in row.values()
        ]
        fields = self.pick(
            *[fields] * 9, fields[:3], [*fields, ""], [*fields, "a,b", "c"], list(row)
        )
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=self.pick(csv.QUOTE_MINIMAL, csv.QUOTE_ALL)
        ).writerow(fields)
        return buffer.getvalue().removesuffix("\r\n")


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    generator = _MessyDataGenerator(seed)
    tables = {
        "accounts": [generator.account(index) for index in range(150)],
        "subscriptions": [generator.subscription(index) for index in range(500)],
        "feature_usage": generator.log(generator.usage, 2500),
        "support_tickets": generator.log(generator.ticket, 600),
        "churn_events": generator.log(generator.churn_event, 300),
        "account_updates": generator.feed(generator.account, 170, 400),
        "subscription_updates": generator.feed(generator.subscription, 550, 400),
    }
    csv_records = [
        (table, generator.csv_record(row))
        for table in SOURCE_TABLES
        for row in tables[table][:120]
    ]
    tables["export_records"] = [
        {
            "record_id": record_id,
            "source_table": table,
            "file_name": f"{table}_0.csv",
            "csv_text": text,
        }
        for record_id, (table, text) in enumerate(
            [*csv_records, ("invoices", "I-1,12")]
        )
    ]
    return tables
