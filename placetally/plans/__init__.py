"""Batch jobs that combine operators and storage. Each is safe to rerun after an interruption at any point."""
