"""Text preprocessing for language-model training: filters, scans, deduplication, token files and packing.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` and read no other column, so extra
columns never collide with their output. Null text is treated as empty. Texts are always read in full,
and empty input produces an empty result. ``queries`` applies each operator to a data directory.
"""
