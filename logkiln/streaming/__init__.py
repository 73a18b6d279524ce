"""Structured Streaming jobs. Each returns its running queries and resumes from a checkpoint."""
