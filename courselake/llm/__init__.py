"""Operators that prepare training text: language, near duplicates, decontamination, personal data, mixing.

Every operator takes DataFrames and returns a DataFrame. Operators read only the columns they
name (by default ``doc_id`` and ``text``), so further columns of any name are ignored.
"""
