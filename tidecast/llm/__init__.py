"""Preparing text for language-model training: cleaning, filtering, deduplication, formatting and encoding at corpus scale."""
