"""Operators for preparing language-model training data from documents and web pages.

Each module holds one operator with its own general interface; ``queries``
applies every operator to the standard tables.  Nothing outside this
subpackage imports it.
"""
