"""Structured Streaming jobs: incremental export ingest and a continuously updated rollup."""
