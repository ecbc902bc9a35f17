"""Prepare text corpora for training language models.

``quality``          robust outlier detection on document statistics
``line_dedup``       line-level deduplication across documents
``jaccard``          near-duplicate detection using an exact join on word shingles
``decontamination``  benchmark contamination detection
``pii``              personally identifiable information
``licenses``         licence notices
``language_model``   Kneser-Ney n-gram scoring
``packing``          packing into bounded-length training sequences
``token_store``      compressed storage for token IDs
``web_archives``     WARC records in ZIP archives
``queries``          each of the above applied to the tables in a directory

Operators take a DataFrame with ``doc_id`` and ``text`` columns and ignore all other columns,
regardless of name. Nothing else in the library depends on this package.
"""
