"""Prepare a text corpus for language-model training: filtering, deduplication, packing and storage.

The operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column. Nothing else in the library
depends on this package.
"""
