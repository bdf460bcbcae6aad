"""Operators that turn a corpus of ``(doc_id, text)`` rows into language-model training data."""
