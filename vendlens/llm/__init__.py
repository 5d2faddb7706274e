"""Preparation of text corpora for language-model training.

Each module is one operator over DataFrames plus the job that applies it to a
folder of tables: benchmark decontamination, language identification, line and
document deduplication, tokenisation, quality scoring, archives, secret scans,
token counts and embedding deduplication.
"""
