"""Operators that prepare a text corpus for training a language model.

Operators read fixed column names, mostly ``doc_id`` and ``text``. Added columns overwrite input
columns of the same name, and all others pass through unchanged. Null text is treated as an empty
string, invalid UTF-8 is decoded as U+FFFD, and empty input produces empty output. Data that must
survive executor loss is written under ``spark.checkpoint.dir``.
"""
