"""Preparing text for language-model training: filtering, deduplication, privacy, mixing, tokens, search.

Every module holds one operator with a general DataFrame interface;
``estatelens.llm.jobs`` applies them to the tables of a data folder.
"""
