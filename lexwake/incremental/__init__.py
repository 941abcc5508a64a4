"""Stored results that are updated incrementally.

Each module keeps its tables in its own :class:`lexwake.sources.store.TableStore`. Each run is a
single idempotent transaction: a failed run leaves the tables unchanged, and a rerun is always safe.
"""
