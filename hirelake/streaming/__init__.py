"""Incremental jobs on Structured Streaming: loading files as they land, keeping report counts current."""
