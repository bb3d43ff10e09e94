"""Readers, raw-file parsers and sinks."""
