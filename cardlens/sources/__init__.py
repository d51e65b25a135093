"""Readers for the delivered feeds, the load manifest, rules and reference tables."""

from cardlens.sources.feeds import (
    FEEDS,
    FEED_ORDER,
    FeedSpec,
    read_feed,
    read_table,
    read_drop_files,
    read_quality_rules,
)

__all__ = [
    "FEEDS",
    "FEED_ORDER",
    "FeedSpec",
    "read_feed",
    "read_table",
    "read_drop_files",
    "read_quality_rules",
]
