"""Spark runtime utilities for sessions, shared storage and executors."""
