"""Preparation of text corpora for language-model training.

Each module holds one operation on a table of documents (or conversations):
fingerprints, near-duplicate groups, quality rules, token counts, licence
scans, mixing, packing, binary token files, sharding, chat rendering,
fill-in-the-middle texts, learned quality scores and periodic runs.
``jobs`` applies them to the tables of a data folder.
"""
