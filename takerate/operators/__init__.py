"""Skew-resistant DataFrame operators with no marketplace-specific logic."""
