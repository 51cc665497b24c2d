"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with a string column `text` and, where needed, a bigint
`doc_id`. Unless documented otherwise, they follow these conventions:

- Each row is a document. Duplicate rows are allowed, and `doc_id` may be null or non-unique.
- Null text is treated as empty, and invalid UTF-8 bytes as U+FFFD. Text is never truncated.
- Results are added as columns, overwriting columns of the same name and preserving all others.
- Empty input produces an empty result with the usual schema.

Nothing outside this package depends on it.
"""

from staylens.session import register_pickle_by_value

register_pickle_by_value(__name__)
