"""Prepare a text corpus for training language models: filter, deduplicate, tokenise and pack.

Operators take a DataFrame with an integer ``doc_id`` and a string ``text``. Each works on its own
projection, so extra column names cannot collide. The rest of the library never imports them.
"""
