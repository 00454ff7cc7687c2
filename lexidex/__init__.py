"""lexidex: a Spark-native engine for indexing and searching collections of books.

The library turns fetched book bodies and catalogue pages into a validated corpus,
builds vocabularies, inverted indexes, TF-IDF and BM25 postings, and answers whole
tables of searches with spelling correction, highlighted snippets, definitions and
synonyms. Every operator is a DataFrame-in, DataFrame-out function planned by Catalyst.
"""

from lexidex.session import build_session, work_root

__all__ = ["build_session", "work_root"]
