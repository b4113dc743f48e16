"""Operations for preparing text corpora for language-model training.

Each module holds one operation as functions from DataFrames to a DataFrame.
Tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels``
(doc_id, quality, toxic), ``benchmark`` (item_id, text) and ``conversations``
(conv_id, turn, role, text). ``queries`` applies each operation to the tables
of a folder. Nothing outside this subpackage imports it.
"""
