"""Corpus preparation for language-model training: cleaning, de-duplication,
filtering, search and tokenisation of text tables, as Spark jobs."""
