"""Streaming forms of the link, reject export and mirror jobs."""
