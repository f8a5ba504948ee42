"""Sources and sinks: parquet tables, edge-list text and the job's text outputs."""
