"""Jobs that write data: extracts, loads and materialized reports. All jobs are safe to rerun."""
