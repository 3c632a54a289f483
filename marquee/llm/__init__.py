"""Operators and jobs that prepare text corpora for training language models.

Each operator module takes and returns DataFrames; ``jobs`` holds the jobs that run them over a
folder of landed tables.  Nothing outside this subpackage imports it.
"""
