"""Structured Streaming jobs that incrementally update corpora, answers and scores as files arrive."""
