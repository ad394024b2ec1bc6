"""Preparing documents and web pages as training text.

Each module is one operator on DataFrames: repeated text, benchmark leaks, host
reputation, toxicity, web archives, shards, repeated lines, near copies, source
mixing and fingerprints. ``queries`` applies them to a folder of tables.
"""
