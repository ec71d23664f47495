"""Text corpus preparation for language model training: filtering, deduplication, scoring, packing and archives.

Operators take a DataFrame of documents with a BIGINT `doc_id` and a STRING `text`. Unless documented
otherwise, each ignores all other columns, treats null text as empty, and returns one row per input
row, including rows with null ids and duplicate rows. Empty input produces an empty result.
"""
