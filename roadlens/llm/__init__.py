"""Preparation of language-model training data: cleaning, de-duplication, tokens, packing, search.

Every module holds one operator with a general interface over DataFrames;
:mod:`roadlens.llm.queries` applies them to the tables of a folder. Nothing
else in the library imports this subpackage.
"""
