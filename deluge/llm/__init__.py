"""Training-data operators: deduplication, scoring, filtering, packing and layout of text corpora.

Each module holds one operator with a general interface over DataFrames;
``queries`` applies them to a folder of tables.  Nothing outside this
subpackage imports it.
"""
