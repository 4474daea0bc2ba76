"""Operators for preparing language-model training data: one module per job.

Documents are rows of ``doc_id`` and ``text``.  A null text counts as the empty
text unless a docstring says otherwise; columns an operator does not name are
ignored, so extra columns can never clash with its own.
"""
