"""DataFrame operators over bars, daily sessions, gaps, signals and ingest."""
