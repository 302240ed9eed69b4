"""Text corpus preprocessing for language model training.

The operators take DataFrames of documents (``doc_id``, ``text``) or pages (``page_id``, ``url``,
``html``) with integer ids. They read each text in full and write intermediate tables to the directory
set by ``spark.checkpoint.dir``. The rest of the library does not depend on this package.
"""
