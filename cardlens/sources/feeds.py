"""The five daily feeds and the tables that describe their delivery.

Each feed table holds every delivered row as raw text plus four delivery
columns: ``drop_date`` (the drop folder, YYYY-MM-DD), ``file_name``,
``batch_id`` (the load) and ``delivered_at`` (one UTC time per file).
``FEEDS`` names each feed's key and value columns; the clean layer, the
quality checks and staging are all driven from it.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

DELIVERY_COLUMNS = ["drop_date", "file_name", "batch_id", "delivered_at"]
LINEAGE_COLUMNS = ["_run_date", "_source_file", "_ingested_at", "_batch_id"]


@dataclass(frozen=True)
class FeedSpec:
    """Shape of one feed: its key, raw value columns and clean-layer types."""

    name: str
    key: str
    value_columns: tuple[str, ...]
    # clean-layer conversion per column: "text", "int", "real" or "date"
    clean_types: dict[str, str] = field(default_factory=dict)
    # value columns the clean table leaves out
    dropped: tuple[str, ...] = ()

    @property
    def table(self) -> str:
        return f"card_{self.name}"

    @property
    def staging_table(self) -> str:
        return f"stg_{self.name}"

    @property
    def clean_table(self) -> str:
        return f"clean_{self.name}"

    @property
    def raw_columns(self) -> list[str]:
        return [self.key, *self.value_columns]

    @property
    def tie_breakers(self) -> list[str]:
        return list(self.value_columns)

    @property
    def clean_columns(self) -> list[str]:
        return [c for c in self.raw_columns if c not in self.dropped]


FEEDS: dict[str, FeedSpec] = {
    "applications": FeedSpec(
        "applications",
        "application_id",
        ("scorecard_version", "decision", "bureau_score", "product", "channel", "segment", "promo_code"),
        {"bureau_score": "int"},
        dropped=("promo_code",),
    ),
    "accounts": FeedSpec(
        "accounts",
        "account_id",
        ("application_id", "activation_date"),
        {"activation_date": "date"},
    ),
    "transactions": FeedSpec(
        "transactions",
        "transaction_id",
        ("account_id", "transaction_date", "amount", "merchant_name"),
        {"transaction_date": "date", "amount": "real"},
        dropped=("merchant_name",),
    ),
    "payments": FeedSpec(
        "payments",
        "payment_id",
        ("account_id", "payment_date", "amount", "payment_status"),
        {"payment_date": "date", "amount": "real"},
    ),
    "delinquency": FeedSpec(
        "delinquency",
        "account_id",
        ("days_past_due", "default_flag"),
        {"days_past_due": "int", "default_flag": "int"},
    ),
}

# The fixed order in which feeds are checked and reported.
FEED_ORDER = ["applications", "accounts", "transactions", "payments", "delinquency"]


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_feed(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """Read a delivered feed (``card_<feed>``) with its raw and delivery columns."""
    return read_table(spark, root, FEEDS[feed].table)


def read_drop_files(spark: SparkSession, root: str) -> DataFrame:
    """The load manifest: one row per file delivered in a load."""
    return read_table(spark, root, "drop_files")


def read_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """The quality rule set (feed, rule, column_name, allowed, lo, hi)."""
    return read_table(spark, root, "quality_rules")
