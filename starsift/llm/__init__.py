"""Operators that turn a raw text corpus into training data for language models.

``quality``          quality filtering with a co-trained classifier
``language_id``      language identification with error-correcting output codes
``secrets``          credential scanning with patterns and a conditional random field
``exact_dedup``      exact deduplication with Patricia tries
``simhash``          near-duplicate detection with BK-trees over SimHash fingerprints
``substring_dedup``  substring deduplication with relative Lempel-Ziv parsing
``mixing``           source mixing to target weights with Sainte-Laguë apportionment
``bpe``              byte-level BPE encoding and decoding in DuckDB
``vector_search``    exact top-k search with columnar branch-and-bound
``warc``             a Spark data source for web archives
``queries``          single-call entry points for each operator over a directory of Parquet tables

In this package, words are delimited by ASCII whitespace and null text is treated as empty.
Nothing else in the library depends on this package.
"""

from starsift.session import register_pickle_by_value

register_pickle_by_value(__name__)
