"""Models trained on patient vectors, and utilities for validating them."""
