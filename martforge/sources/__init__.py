"""Snapshot readers, file contracts and sinks."""
