"""Small test corpora and brute-force reference implementations of the operators.

All texts are synthetic.
"""

import hashlib
import itertools
import random
from collections import Counter
from fractions import Fraction

DOCS_SCHEMA = "doc_id long, text string"
# Column names the operators use internally, plus one that needs quoting.
CLASHING_COLUMNS = [
    "row",
    "key",
    "words",
    "data",
    "size",
    "node",
    "count",
    "items",
    "address",
    "odd.name",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two\x00 WORDS",
    "É é İ ΑΣ 😀 x\x1fy",
]


def random_text(seed, num_words: int) -> str:
    """Generate a text of random words, each three to eight letters long."""
    rng = random.Random(seed)
    letters = "abcdefghijklmnopqrstuvwxyzé"
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(num_words)
    )


def mutate_text(text: str, seed, num_edits: int) -> str:
    """Return the text with ``num_edits`` words replaced at random."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = random_text(rng.random(), 1)
    return " ".join(words)


def corpus(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), DOCS_SCHEMA)


def with_clashing_columns(df):
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in CLASHING_COLUMNS))


def assert_clashing_columns_survive(df):
    values = df.select(*(f"`{name}`" for name in CLASHING_COLUMNS)).distinct().collect()
    assert values == [("mine",) * len(CLASHING_COLUMNS)]


def split_words(text) -> list[bytes]:
    return (text or "").encode().lower().split()


def make_shingles(words, width: int) -> set[tuple]:
    return {
        tuple(words[i : i + width])
        for i in range(max(1, len(words) - width + 1))
        if words
    }


def reference_similarity(rows, width: int, threshold: float) -> list[tuple]:
    """Return ``doc_id``, shingle count, component ID and degree for each ``(doc_id, text)``."""
    shingle_sets = [make_shingles(split_words(text), width) for _, text in rows]
    min_similarity = Fraction(str(threshold))
    components = [{i} for i in range(len(rows))]
    degrees = Counter()
    for left, right in itertools.combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and overlap >= min_similarity * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            degrees.update([left, right])
            merged = components[left] | components[right]
            for member in merged:
                components[member] = merged
    member_ids = [
        {rows[member][0] for member in component} - {None} for component in components
    ]
    return [
        (doc_id, len(shingle_sets[i]), min(member_ids[i], default=None), degrees[i])
        for i, (doc_id, _) in enumerate(rows)
    ]


def reference_repeats(texts, window_size: int) -> list[list[tuple[int, int]]]:
    """Return the byte ranges covered by repeated windows in each text."""
    encoded_texts = [(text or "").encode() for text in texts]
    windows = [
        [text[i : i + window_size] for i in range(len(text) - window_size + 1)]
        for text in encoded_texts
    ]
    counts = Counter(itertools.chain(*windows))
    ranges_by_text = []
    for text_windows in windows:
        ranges = []
        for offset in (
            i for i, window in enumerate(text_windows) if counts[window] > 1
        ):
            start = ranges.pop()[0] if ranges and ranges[-1][1] >= offset else offset
            ranges.append((start, offset + window_size))
        ranges_by_text.append(ranges)
    return ranges_by_text


def remove_ranges(text, ranges) -> bytes:
    data = bytearray((text or "").encode())
    for start, stop in reversed(ranges):
        del data[start:stop]
    return bytes(data)


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()
