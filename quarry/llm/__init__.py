"""Training-data preparation: operators on text corpora, each usable on its own.

Every operator takes a DataFrame of documents (``doc_id``, ``text``, ...) and
returns a DataFrame; the ``run_*`` functions read the tables from a folder.
"""
