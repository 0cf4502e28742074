"""Reshaping, searching and auditing event rows."""
