"""Operators for preparing language-model training data at corpus scale.

Each module holds one operator over DataFrames: near-copy joins, removal of
repeated text, source mixing, sequence packing, scoring and filtering.
``jobs`` applies them to a folder of Parquet tables.
"""
