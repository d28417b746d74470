"""Triggered streams that update tables incrementally and resume from their checkpoints."""
