"""Incremental tables, maintained by merging newer row versions instead of doing a full reload.

Merges are idempotent and independent of how updates are batched or ordered, so an interrupted
job can simply be rerun. Later runs read original rows only from new or modified source files.
The update feed may contain just the updates since the last run, or replay earlier ones.
"""
