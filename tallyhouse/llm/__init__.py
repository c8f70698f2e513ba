"""Operations on text corpora and embeddings for preparing training data.

Each module holds one operation as functions from DataFrames to DataFrames;
``queries`` applies them to the tables of one data folder.  Nothing outside
this subpackage imports it.
"""
