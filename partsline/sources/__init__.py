"""Sources and sinks: input tables, fetched pages and CSV files."""
