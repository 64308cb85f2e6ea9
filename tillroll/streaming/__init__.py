"""Structured Streaming versions of the jobs: landed files processed as they arrive."""
