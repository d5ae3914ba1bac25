"""Sources and sinks: queue deliveries, bronze landing files, Parquet layer tables."""
