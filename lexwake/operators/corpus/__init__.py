"""Analyses of a labelled corpus.

Inputs are the tables parsed by :mod:`lexwake.sources.corpus`, including duplicates:

* ``doc_categories``: ``(category, doc_id)``
* ``doc_terms``: ``(term_id, doc_id)``, plus ``weight`` for some analyses
* ``vectors``: ``(doc_id, terms)``, the same data as ``doc_terms`` with one row per input line
* ``term_stems``: ``(term_id, stem)``
"""
