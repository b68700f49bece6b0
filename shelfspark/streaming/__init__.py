"""Structured Streaming jobs over the change feed and hover requests."""

from shelfspark.streaming.jobs import (
    daily_update_counts_stream,
    hover_drilldown_stream,
    hover_visits_stream,
    merge_updates_stream,
    merged_catalog,
)

__all__ = ["daily_update_counts_stream", "hover_drilldown_stream", "hover_visits_stream", "merge_updates_stream", "merged_catalog"]
