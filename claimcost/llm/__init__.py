"""Preparation of text for training language models, as Spark jobs.

Each module holds one operator: it takes a DataFrame of documents (or
vectors) and returns a DataFrame.  :mod:`claimcost.llm.queries` applies each
of them to whole tables with production settings.
"""
