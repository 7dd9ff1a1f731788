"""Operators for preparing text corpora to train language models.

Toxicity scores, secret and personal-data spans, main text of web pages,
document fingerprints, boilerplate lines, benchmark leaks, WARC archives,
near-duplicates and byte-level BPE.  Nothing else in the library needs this
subpackage.
"""
