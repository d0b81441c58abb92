"""Table, CSV and JDBC sources and sinks."""
