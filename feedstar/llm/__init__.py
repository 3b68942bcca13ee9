"""Operators that prepare training text: scans, extraction, filters, near duplicates, mixing and placement.

Nothing else in the library imports this subpackage.  Every operator takes and
returns DataFrames; extra columns pass through untouched, and a result column
replaces an input column of the same name.
"""
