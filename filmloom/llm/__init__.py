"""LLM training data preparation: archiving, filtering, deduplication, decontamination and mixing.

Nothing else in the library depends on this package.
"""
