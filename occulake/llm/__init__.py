"""Preparing text corpora for language-model training.

Each module holds one operator over a table of documents, pages, vectors or
token files; ``corpus_pipeline.py`` at the top of the repository chains five
of them. Nothing else in the library imports this package.
"""
