"""Operations of a training-data pipeline on tables of documents, pages and vectors.

Each module holds one operation as a function from DataFrames to DataFrames;
``jobs`` applies them to a folder of tables.
"""
