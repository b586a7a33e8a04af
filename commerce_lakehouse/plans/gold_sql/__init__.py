"""Reference SQL (DuckDB dialect) of jobs, over the silver and gold tables that they read."""
