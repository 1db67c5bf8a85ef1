"""Readers and writers: typed scans of the raw tables and report sinks."""
