"""Preparation of text corpora for training language models.

Every operator takes and returns DataFrames, runs its heavy work inside Spark
tasks and treats whole texts. ``queries`` applies each of them to the shared
tables; ``corpus_pipeline.py`` at the top of the repository chains five.
"""
