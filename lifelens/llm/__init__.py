"""Preparation of text corpora for language-model training.

Each module is one operator: functions from DataFrames to a DataFrame, plus a
`run_*` job that applies it to a table of the data folder.
"""
