"""Structured Streaming jobs: merge captures into stores and rescore."""
