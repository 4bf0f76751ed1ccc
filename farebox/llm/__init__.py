"""Preparation of text corpora for language-model training.

Each module holds one operator as plain ``DataFrame -> DataFrame`` functions:
``mixing``, ``substrings``, ``neardup``, ``neighbours``, ``packing``,
``language``, ``quality``, ``toxicity``, ``secrets``, ``exact``,
``fingerprints``, ``conversations`` and ``periods``.
``jobs`` applies them to the tables of a folder.
"""
