"""Preparation of text corpora for training language models.

Every operator takes the ``documents`` DataFrame (``doc_id``, ``text`` and any further
columns) and reads whole texts of all rows.  :mod:`tessera.llm.queries` applies each of
them to the documents table of a data folder.
"""
