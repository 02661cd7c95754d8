"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator that takes DataFrames and returns DataFrames:
web archives, line templates, token shards, benchmark decontamination, line
quality rules, secret scanning, SimHash near-duplicates, token rollups,
language identification, sequence packing, word models, audits of overlapping
filters and phrase mining.  The operators shuffle keys, hashes
and counts and leave document texts where they are unless their needs them elsewhere.  :mod:`dimwright.llm.jobs` applies each operator to the tables of a data folder.
"""
