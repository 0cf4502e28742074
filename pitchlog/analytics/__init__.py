"""Football statistics computed from the event table."""
