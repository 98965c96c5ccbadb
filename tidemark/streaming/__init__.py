"""Incremental jobs: streams with checkpoints and batch upserts that survive restarts."""
