"""Preparation of text corpora for language-model training.

Each module holds one operator over DataFrames and a job of the form
``job(spark, base_dir)`` that applies it to a dataset folder.
"""
