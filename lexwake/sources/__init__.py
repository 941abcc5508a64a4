"""Readers and writers. All accept any path that Spark supports."""
