"""Prepare a text corpus for language-model training: filter, deduplicate, clean, tokenize and shard it.

Operators take a DataFrame with a ``text`` column and, unless documented otherwise, follow these rules:

* Each input row produces one output row, including duplicate rows and rows with null ids.
* Null text is treated as empty, and invalid UTF-8 bytes as U+FFFD. Texts are never truncated.
* Other columns pass through, but a result column overwrites an input column with the same name.
* Empty input produces an empty DataFrame with the usual output schema.
"""
