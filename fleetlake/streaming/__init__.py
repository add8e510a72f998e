"""Structured Streaming jobs: ingestion into the lake and stateful garage counts.

Stateless steps reuse the batch operators unchanged; every query has its own
checkpoint folder, so a restart resumes from committed offsets and state.
"""
