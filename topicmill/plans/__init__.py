"""Scalable query plan patterns: checkpointing, skew-resistant joins, tiling and training passes."""
