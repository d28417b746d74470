"""Test helpers: synthetic data, comparison utilities and pure-Python reference models."""
