"""Reading and writing tables: source scans, CSV and dated snapshots, JDBC, warehouse sinks."""
