"""Operators that turn web pages and raw documents into training data for language models.

Documents have ``doc_id`` and ``text`` columns; pages have ``page_id``, ``url`` and ``html``. Unless an operator
documents otherwise:

- null text is treated as an empty string, and text is never truncated;
- ids may be null or duplicated, and every input row produces one output row;
- other columns pass through, except that an added column replaces an input column of the same name;
- empty input produces empty output.
"""
