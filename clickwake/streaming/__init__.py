"""Shared infrastructure for streaming jobs: clocks, watermarks, outputs and restart handling."""
