"""Skew-tolerant DataFrame operators used to build the analyses."""
