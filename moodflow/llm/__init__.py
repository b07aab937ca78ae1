"""Preparing a text corpus for language-model training: one module per operator.

Each operator takes DataFrames and returns a DataFrame; ``queries`` applies them
to the tables of a data folder. Texts are processed where Spark reads them. As a rule
only digests, spans, counts and lengths are shuffled; repeated passages, archives and
repaired conversations also need some or all of the texts brought together.
"""
