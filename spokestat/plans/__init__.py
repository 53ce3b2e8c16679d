"""Jobs composed from the operators: ingest, loading, scoring and reports."""
