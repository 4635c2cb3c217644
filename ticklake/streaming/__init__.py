"""The streaming consumer and its stateful per-batch jobs."""
