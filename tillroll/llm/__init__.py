"""Preparation of text corpora for language-model training: counting, scoring, filtering and de-duplication.

Every operator takes DataFrames and column names; :mod:`tillroll.llm.jobs` applies them to a folder of tables.
Nothing outside this package imports it.
"""
