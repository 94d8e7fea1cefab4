"""Structured Streaming jobs: event-time windows with watermarks, stream
deduplication, a stream-stream interval join for long-ride alerts and
micro-batch upserts into the spend report table."""
