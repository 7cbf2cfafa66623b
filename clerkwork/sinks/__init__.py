"""Idempotent output sinks. Every sink can be retried without producing duplicate or partial output."""
