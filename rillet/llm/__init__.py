"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a table of documents or pages: filtering
by learned rules, mixing, duplicate search, archives, list matching, personal
data, sharding, benchmark leaks and toxicity.
"""
