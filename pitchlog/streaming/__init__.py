"""Structured Streaming jobs for incoming pages, calendars and event deliveries."""
