"""End-to-end batch jobs: ingest, publishing, loading, maintenance and the timeline."""
