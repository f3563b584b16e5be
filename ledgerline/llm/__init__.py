"""Operators that turn a crawl of documents into training data for language models.

Near and exact duplicate search, language and quality models, secret and
toxicity scans, document fingerprints, source mixing and sequence packing.
Each module holds one operator with its own parameters; ``jobs`` applies them
to a folder of tables.  Nothing outside this subpackage imports it.
"""
