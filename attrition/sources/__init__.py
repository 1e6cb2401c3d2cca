"""Readers and writers: stored tables, raw CSV exports, scoring-request payloads, result sinks."""
