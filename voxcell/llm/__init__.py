"""Preparing text collections for training language models.

One module per operator; :mod:`voxcell.llm.queries` applies each of them to
a folder of tables. Nothing else in the library imports this package.
"""
