"""Operators that prepare text corpora for training language models.

Operators read ``doc_id`` (an integer) and ``text`` and ignore other input columns, which may have
any names. Null text is treated as empty, texts are never truncated, and empty input produces
empty output. A text is never split across tasks, and processing it in Python takes up to about
40 times its size in memory. Nothing else in the library depends on this package.
"""
