"""Change-feed processing with Structured Streaming: upserts, deletes, and refreshed aggregates."""
