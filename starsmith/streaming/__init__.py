"""Structured Streaming jobs that update warehouse tables as new files arrive."""
