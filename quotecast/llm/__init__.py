"""Text corpus preprocessing for language model training.

The operators take a DataFrame of documents with an integer `doc_id` column and a `text` column;
use `id_col` and `text_col` to override these names. Null text is treated as an empty string.
Operators that add columns overwrite existing columns of the same name. `jobs` applies each operator
to the tables in an input directory.
"""
