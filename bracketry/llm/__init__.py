"""Operators that prepare a text corpus for language-model training.

Each module holds one operator with a general interface; ``queries`` applies
the operators to a folder of tables with production settings.
"""
