"""Reading the inputs (tables, streams, JSON payloads) and writing the outputs
(results table, summary tables, JDBC)."""
