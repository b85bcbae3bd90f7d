"""Structured Streaming jobs: the once-a-day admission of fetch responses and the
incremental silver refresh."""
