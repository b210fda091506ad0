"""End-to-end claims pipeline: configuration, stages and execution order."""
