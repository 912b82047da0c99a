"""Sources and sinks: invoice export records, stored tables, datasets, JDBC."""
