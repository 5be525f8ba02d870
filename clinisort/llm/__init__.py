"""Operators that prepare a text corpus for training language models.

Document tables have an integer ``doc_id`` and a string ``text``. Both may contain nulls and duplicates. Operators that
return their input columns pass extra columns through and overwrite any that share a name with an output column.
Nothing else in the library depends on this package.
"""
