"""Fetch source data and parse it into typed rows."""
