"""Readers and writers: raw tables, landed CSV lines, JSON seed files,
stored reports, CSV and JSON-array sinks, versioned folders."""
