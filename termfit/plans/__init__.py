"""Skew-resistant query patterns for joins, ranking, sorting and checkpointing."""
