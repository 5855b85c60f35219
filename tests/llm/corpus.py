"""Synthetic text generators and reference implementations for testing the operators."""

import random
import re
from string import ascii_lowercase, ascii_uppercase

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def generate_words(seed, num_words, alphabet=ascii_lowercase):
    """Return a list of random words, deterministic for a given seed."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    ]


def tokenize(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def shingles_of(text, width=5):
    words = tokenize(text)
    return (
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, 1))
        }
        if words
        else set()
    )


def documents(spark, texts):
    """Build a documents DataFrame from texts (numbered from 0) or (doc_id, text) pairs."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, "doc_id long, text string").coalesce(2)


def collect_by_id(df, id_column="doc_id"):
    return {row[id_column]: row for row in df.collect()}
