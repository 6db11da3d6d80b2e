"""Multi-step batch jobs that persist their results under a path and are safe to rerun."""
