"""Readers: every source returns a DataFrame with a declared schema."""
