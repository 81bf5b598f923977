"""Preparation of text corpora for language-model training.

Each module holds one operator over a table of documents or web pages, and a
thin job that applies it to a data set folder with production settings.
"""
