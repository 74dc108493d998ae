"""Prepare text corpora for training language models: filter, deduplicate, mix, score and encode.

The operators take a DataFrame of documents with the columns ``doc_id`` (an integer) and ``text``;
mixing and line deduplication also require ``source``. Throughout the package, words are delimited
by ASCII whitespace and null text is treated as an empty string.
"""
