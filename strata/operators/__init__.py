"""Reusable relational building blocks: latest row per key, size-checked broadcast
and the per-commit sweep of kept rows."""
