"""Typed reads, versioned snapshots and file sinks."""
