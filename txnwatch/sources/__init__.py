"""Feed schemas, readers, ingestion and sinks."""

from txnwatch.sources.feeds import (
    FEED_LAYOUTS,
    FeedRoles,
    read_table,
    resolve_roles,
)

__all__ = ["FEED_LAYOUTS", "FeedRoles", "read_table", "resolve_roles"]
