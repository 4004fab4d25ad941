"""Operators that prepare a text corpus for training language models.

Operators select their required columns by name (``doc_id``, ``text`` and, where documented, ``lang`` or ``source``)
and ignore all others, regardless of name. Reports have one row per input row, including duplicates and rows
with a null ID, and empty input produces an empty report. Filters preserve the input schema.
``queries`` applies each operator to the tables in a data directory.
"""
