"""Operators that turn a corpus of documents into training data for language models.

Each operator takes a DataFrame with ``doc_id`` and ``text`` columns. Unless documented otherwise:

- null text is treated as empty, and invalid UTF-8 bytes as U+FFFD;
- texts are never truncated, so memory usage is proportional to text length;
- every input row gets a result, even if its ``doc_id`` is null or duplicated; null IDs sort last;
- other columns are never read, regardless of name, and filters pass them through unchanged;
- empty input yields an empty result with the usual schema.
"""
