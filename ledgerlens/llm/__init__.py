"""Preparation of text corpora for language-model training, as Spark DataFrame jobs.

Each module holds one operation on documents, vectors, urls or conversations;
``queries`` applies each to the tables of one folder.
"""
