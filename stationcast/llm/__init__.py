"""Preparation of text for language-model training, as Spark jobs over tables of documents."""
