"""Readers and writers: declared-schema table reads, versioned tables, CSV and JSON sinks."""
