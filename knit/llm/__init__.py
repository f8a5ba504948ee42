"""Preparing text corpora for language-model training.

Each module holds one operator over tables like ``documents`` (``doc_id,
text, lang, source, n_chars``), ``pages`` or ``conversations``, and the job
that applies it to a whole table.
"""
