"""Readers and writers: declared-schema table scans, landed card pages,
the manager sheet, free-text id files and the report sinks."""
