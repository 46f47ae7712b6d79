"""Column expressions: text parsing, seeded hashing and small statistics."""

from revlens.functions.hashing import hash_fold, seeded_md5
from revlens.functions.text import parse_count_word, parse_mdy_date, split_words

__all__ = ["hash_fold", "parse_count_word", "parse_mdy_date", "seeded_md5", "split_words"]
