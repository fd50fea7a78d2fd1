"""Structured Streaming jobs that update a store's tables as new files arrive.

No job uses a watermark, so revisions to old observations, late alerts and late findings are all processed.
Micro-batch writes are idempotent, so each input row takes effect exactly once, even across restarts.
"""
