"""Operators that prepare training text: filtering, deduplication, redaction, mixing, packing."""
