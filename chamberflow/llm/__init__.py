"""Training-data operators for text corpora, embeddings and web pages.

Each module holds one operator with a general interface, and a job function
``(spark, tables_dir) -> DataFrame`` that applies it to the tables of a folder.
"""
