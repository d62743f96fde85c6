"""The ingest and the derived views as checkpointed streaming queries."""
