"""The layered table store: plain tables and commit-logged bronze history tables."""
