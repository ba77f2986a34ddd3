"""Structured Streaming jobs: file streams upserted into audited tables per micro-batch."""
