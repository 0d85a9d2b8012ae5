"""Output sinks: Parquet tables, CSV audit logs and a publishing target."""
