"""Text preparation for language-model training: extraction, filtering, deduplication, tokenization and search.

Unless documented otherwise, all operators handle edge cases the same way. Null text is treated as an empty
string. Text is never truncated. Null and duplicate ids are passed through, and duplicate rows each get their
own result. Empty input produces an empty result with the usual schema. An operator that adds a column
overwrites any input column of the same name and leaves the other columns unchanged.
"""
