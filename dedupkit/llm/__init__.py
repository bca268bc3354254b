"""Preparation of text corpora for training language models.

Every operator takes a DataFrame of documents (an id, a ``text`` and any
other columns) and runs over whole texts and all rows. Texts are read as
UTF-8; NULL text counts as empty unless an operator says otherwise.
"""
