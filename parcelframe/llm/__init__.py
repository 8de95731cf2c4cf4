"""Operators that prepare text corpora, pages and embeddings for training language models.

Every operator takes DataFrames and returns DataFrames.  Beside each one stands a
query function of ``(spark, folder)`` that applies it to a whole table of the folder.
"""
