"""Training corpus preparation: deduplication, filtering, mixing, sharding, tokenization and vector search.

All operators follow these conventions, in addition to those in their own docstrings:

- Empty input produces an empty result with the usual schema.
- Extra columns may have any name. Columns added by an operator overwrite input columns of the same name.
- All randomness comes from seeded hashes, so retried tasks produce the same rows.
- Intermediate tables are materialized under ``spark.checkpoint.dir``, and returned DataFrames may read from them.
"""
