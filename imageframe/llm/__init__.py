"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, operators handle edge cases as follows:

- Null text is treated as an empty string, and long text is never truncated.
- Rows with a null id are ignored, and the rest are deduplicated by id.
- Identical texts with different ids are distinct documents, and the smaller id breaks ties.
- Operators read only their documented columns, so other columns may have any name.
- Empty input produces an empty result with the usual schema.
"""
