"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns and handle edge cases
consistently: null text is treated as empty, IDs may be null or duplicated, every input row is
processed, empty input produces empty output, and extra columns never affect the result, regardless
of their names.
"""
