"""Decoding, cleaning and auditing of the raw tracker topic."""
