"""Parse saved football match pages into an event table, keep it up to date, and analyse it with Spark."""

__version__ = "0.1.0"
