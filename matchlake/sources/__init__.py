"""Sources and sinks: landed tables, raw JSON, CSV, JDBC, events, fetching."""
