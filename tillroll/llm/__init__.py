"""Filter, deduplicate, decontaminate and pack a text corpus for language model training.

Operators take ``documents``, a DataFrame with at least an integer ``doc_id`` and a ``text``. Unless otherwise noted:

* null text is treated as empty, and text is never truncated;
* every row is a document, even if its ``doc_id`` is null or not unique, and repeated rows count as duplicates;
* empty input produces an empty result with the usual schema;
* other columns, regardless of name, are ignored by reports and passed through unchanged by filters.
"""
