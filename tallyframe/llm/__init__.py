"""Prepare text for language-model training, from web archives to filtered, deduplicated and mixed token files.

Document operators read ``doc_id`` (an integer) and ``text``. Page operators read ``page_id``, ``url`` and
``html``. The trie reads ``conv_id``, ``turn``, ``role`` and ``text``. Null text is treated as an empty string.
Extra input columns never affect an operator, regardless of their names: it either returns only its own output
columns or, if it filters or edits rows, returns exactly the input columns.
A word is a sequence of characters other than ASCII whitespace.
"""
