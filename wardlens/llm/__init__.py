"""Prepare text corpora for LLM training: filtering, deduplication, pseudonymisation, tokenisation and archiving.

Unless documented otherwise, operators take DataFrames with ``doc_id`` and ``text`` columns. Null text is treated as
empty. The rest of the library does not depend on this package.
"""
