"""Sources and sinks: stored tables, landing folders, feeds, HTTP, JDBC, CSV."""
