"""Structured Streaming jobs that read change feeds from their landing folders.

The jobs accept arbitrarily late data, so they use no event-time watermark. State is persisted
in tables rather than held in executor memory.
"""
