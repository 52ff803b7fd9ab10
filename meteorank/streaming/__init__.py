"""Structured Streaming jobs that keep summaries, series, quarantines and the link
graph current as new files arrive, and resume from their checkpoints."""
