"""Readers, page extraction and partitioned sinks."""
