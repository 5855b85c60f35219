"""Operators that prepare a text corpus for training language models. See README.md in this folder for details.

The rest of the library does not depend on this package.
"""
