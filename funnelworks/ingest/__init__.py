"""Idempotent jobs that load raw events and API responses into stored tables."""
