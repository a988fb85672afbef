"""Preparing text corpora for language-model training.

Each module holds one operator with its own general interface and, at its end, the
report that applies it to a whole table. Models are fitted here from the given tables;
tokenizer vocabularies are read from files the caller names.
"""
