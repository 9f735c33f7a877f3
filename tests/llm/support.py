"""Test corpus builders and brute-force reference implementations."""

import random
from itertools import combinations

from pyspark.sql import functions as F

from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id long, text string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "id key row text_key line_nos version digest words label score ids pool pos col count rule probe".split()


def documents(spark, rows):
    """Create a DataFrame from ``(doc_id, text)`` tuples or plain texts, which get their zero-based index as ID."""
    records = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    return create_df(spark, records, DOCUMENT_SCHEMA)


def with_conflicting_columns(df):
    return df.withColumns(
        {name: F.lit("mine") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def generate_text(seed, words, vocabulary=5000):
    """Generate random alphabetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        str(rng.randrange(vocabulary)).translate(_DIGITS_TO_LETTERS) + "x"
        for _ in range(words)
    )


def replace_words(text, seed, num_replacements):
    """Return the text with ``num_replacements`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = generate_text(rng.random(), 1) + "z"
    return " ".join(words)


def jaccard(left, right):
    return len(left & right) / len(left | right)


def reference_clusters(items, is_linked):
    """Return each item's ID, its degree, the minimum ID in its connected component, and whether it is that minimum."""
    neighbors = {node: set() for node in items}
    for left, right in combinations(items, 2):
        if is_linked(items[left], items[right]):
            neighbors[left].add(right)
            neighbors[right].add(left)
    component_ids = {}
    for node in sorted(items):
        stack = [node]
        while stack:
            if (current := stack.pop()) not in component_ids:
                component_ids[current] = node
                stack += neighbors[current]
    return [
        (node, len(neighbors[node]), component_ids[node], component_ids[node] == node)
        for node in items
    ]


_DIGITS_TO_LETTERS = str.maketrans("0123456789", "bacedikomu")
