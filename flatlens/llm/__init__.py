"""Preparation of text corpora for language-model training: filtering, deduplication, tokens, packing.

Every module takes DataFrames with a ``doc_id`` and a ``text`` column (or the
columns its docstring names) and ignores any others.  Large intermediate
results are written once to the session's shared checkpoint folder, so a lost
executor costs a re-read and not the job.
"""
