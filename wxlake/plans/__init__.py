"""Jobs: each module holds DataFrame functions, ``run_<name>`` jobs over a folder
of stored tables, and DuckDB statements that restate the exact jobs for tests."""
