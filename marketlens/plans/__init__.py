"""Multi-step jobs that write tables: the marketplace publish job, export ingestion and the
incremental catalog."""
