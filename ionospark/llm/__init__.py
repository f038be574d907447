"""Text preparation for language-model corpora: deduplication, filtering, scoring and tokenization.

Each module holds one operator, a ``DataFrame -> DataFrame`` function with its
own parameters; :mod:`ionospark.llm.jobs` applies them to the corpus tables of
a folder. Nothing outside this package imports it.
"""
