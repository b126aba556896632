"""Incremental analyses with Structured Streaming: results kept current as input rows arrive."""
