"""Input sources: batch tables, streaming feeds and the text archive."""
