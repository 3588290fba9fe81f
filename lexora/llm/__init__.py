"""Operators that prepare text corpora for language-model training.

Every operator takes a DataFrame with ``doc_id`` and ``text`` (other columns are
ignored, whatever their names) and works on whole texts and all rows.
"""
