"""Operators for preparing language-model training data.

Each module holds one operator; :mod:`wardline.llm.queries` applies them to
the standard tables (``documents``, ``embeddings``, ``labels``).
"""
