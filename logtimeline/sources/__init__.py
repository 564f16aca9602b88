"""Data sources and sinks: log folders, topics, Kafka and Parquet tables."""
