"""Operators for preparing language-model training data.

Each module holds one operation from DataFrame to DataFrame; ``queries``
holds the named jobs that apply them to a folder of tables.
"""
