"""Preparation of text corpora for training language models.

Every operator takes DataFrames and returns DataFrames: language identification, exact and
near-duplicate removal, repeated-passage removal, secret scanning, URL filtering, document
fingerprints, subword encoding, sequence packing, shuffled sharding, an audit of filter orders,
middles moved for infilling, and exact vector search.  Documents are rows with an integer ``doc_id``
and a ``text``; a null text counts as empty.
"""
