"""Data extraction from captured match pages and calendar pages."""
