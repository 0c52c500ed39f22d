"""Column expressions shared by every job."""
from termweave.functions.text import (
    base_name,
    collection_of,
    is_hidden_name,
    is_word_term,
    query_key,
    query_pieces,
    terms_of,
)
from termweave.functions.weights import idf, idf_floor, idf_real, log_tf

__all__ = [
    "base_name",
    "collection_of",
    "idf",
    "idf_floor",
    "idf_real",
    "is_hidden_name",
    "is_word_term",
    "log_tf",
    "query_key",
    "query_pieces",
    "terms_of",
]
