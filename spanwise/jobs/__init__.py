"""Idempotent batch jobs that read input locations and publish tables."""
