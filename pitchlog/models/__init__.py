"""Ratings and machine learning models built on the event table."""
