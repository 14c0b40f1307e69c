"""Multi-step jobs that persist their results: ingestion, reloads, builds, merges and exports."""
