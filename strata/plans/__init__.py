"""The models as DataFrame functions: orders, workbooks, users, quality rules,
bronze history and time travel, per-commit state and the access audit."""
