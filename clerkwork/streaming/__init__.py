"""Structured Streaming jobs. They reuse the batch operators and resume from their checkpoints."""
