"""Utilities for starting streaming queries, persisting state across micro-batches, and replaying stored feeds."""
