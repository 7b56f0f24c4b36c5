"""Corpus preprocessing for LLM training: filtering, deduplication, tokenization and sharding.

Operators take a DataFrame with an integer ``doc_id`` and a ``text`` column. Operators that add
columns preserve all rows and other columns, overwriting any input column with the same name.

All operators return an empty result for empty input and process texts without truncation. Row-level
operators are unaffected by null ids and give identical results for duplicate rows. Operators that
compare documents break ties by lowest ``doc_id``.
"""

from tripflow.session import pickle_module_by_value

pickle_module_by_value(__name__)
