"""Preparation of text corpora for language-model training.

Each module is one operator over a table of documents, conversations or
embeddings; ``queries`` applies them to whole tables with standard parameters.
Nothing else in the package depends on this one.
"""
