"""Connectors: the log (Kafka or Parquet copies), the archive, the commit log,
dead letters and keyed result tables."""
