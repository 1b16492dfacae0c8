"""Operators that prepare a text corpus for training a language model.

Documents are rows with a ``doc_id`` (bigint) and a ``text``. Unless an operator says otherwise:

- a null text is treated as empty, and a null id as an ordinary id;
- rows with the same id and text are one document, and each gets that document's result;
- other columns, whatever their names, are ignored by reports and preserved by filters;
- texts are never truncated, and empty input produces an empty result.
"""
