"""DataFrame -> DataFrame steps of the feature and ingest jobs."""
