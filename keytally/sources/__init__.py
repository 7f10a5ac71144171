"""Readers and writers: release tables, raw lines, CSV and text files, sinks."""
