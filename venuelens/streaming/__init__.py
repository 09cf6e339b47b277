"""Structured Streaming versions of the reports that must stay current as rows arrive."""
