"""Small synthetic corpora and pure Python reference implementations of the operators."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from fractions import Fraction
from itertools import combinations, groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_dataframe

# The operators' intermediate and output column names, plus a dotted name that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    *"row digest place key stays first leaf budget epoch uses identity text_hash".split(),
    *"score n_tokens group_size keep_id size block shard signatures a.b".split(),
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "a",
    "  two  blanks \n\n and\ttabs  ",
    "ÀÉ Straße İstanbul ǅ ﬁn 漢字かな 🙂🙂   x\u0085 \x00\x1f",
    "it's we'll DON'T <s> </s> <unk> <0x41> <|endoftext|> 3.14 1,000",
    "x" * 50_000,
    "long text with many words. " * 8_000,
]


def make_documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` rows, adding columns with conflicting names."""
    docs = make_dataframe(spark, "doc_id long, text string", rows).repartition(3)
    return docs.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra")))


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return the edge-case texts plus a null ID, a duplicate row and two texts sharing an ID."""
    extra_rows = [
        (None, "no id"),
        (50, "said twice"),
        (50, "said twice"),
        (51, "one"),
        (51, "other"),
    ]
    return [*enumerate(EDGE_CASE_TEXTS), *extra_rows]


def in_order(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, matching the order returned by ``tuples``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def generate_text(rng: random.Random, num_words: int, vocabulary: int = 5_000) -> str:
    """Generate text from synthetic words mixed with about 30% English stop words."""
    stop_words = ["the", "of", "and", "to", "in"]
    return " ".join(
        (
            rng.choice(stop_words)
            if rng.random() < 0.3
            else _make_word(rng.randrange(vocabulary))
        )
        for _ in range(num_words)
    )


def _make_word(word_id: int) -> str:
    syllables = ["ba", "ke", "li", "mo", "nu", "ra", "se", "ti", "vo", "zu"]
    return "".join(syllables[int(digit)] for digit in f"{word_id:02d}")


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Randomly replace, insert or delete up to ``num_edits`` words."""
    words = text.split(" ")
    for _ in range(num_edits):
        i = rng.randrange(len(words))
        words[i : i + rng.randint(0, 1)] = [generate_text(rng, 1)] * rng.randint(
            len(words) == 1, 1
        )
    return " ".join(words)


def shingle_set(text: str | None, size: int) -> frozenset:
    words = tuple(re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()))
    return frozenset(
        words[i : i + size] for i in range(max(len(words) - size + 1, bool(words)))
    )


def find_similar_pairs(
    sets: Sequence[frozenset], threshold: str
) -> dict[tuple[int, int], float]:
    """Compare all pairs of sets and return those with Jaccard similarity >= ``threshold``."""
    pairs = {}
    for (a, set_a), (b, set_b) in combinations(enumerate(sets), 2):
        if not set_a.isdisjoint(set_b):
            intersection_size = len(set_a & set_b)
            similarity = Fraction(
                intersection_size, len(set_a) + len(set_b) - intersection_size
            )
            if similarity >= Fraction(threshold):
                pairs[a, b] = float(similarity)
    return pairs


def label_components(num_nodes: int, edges: Iterable[tuple[int, int]]) -> list[int]:
    labels = list(range(num_nodes))
    for a, b in edges:
        min_label, max_label = sorted((labels[a], labels[b]))
        labels = [min_label if label == max_label else label for label in labels]
    return labels


def remove_repeated_spans(
    texts: Sequence[str | None], length: int
) -> list[tuple[list, bytes]]:
    """Remove repeated ``length``-byte windows; return each text's removed spans and kept bytes."""
    contents = [(text or "").encode() for text in texts]
    counts = Counter(
        c[i : i + length] for c in contents for i in range(len(c) - length + 1)
    )
    results = []
    for content in contents:
        mask = bytearray(len(content))
        for i in range(len(content) - length + 1):
            if counts[content[i : i + length]] > 1:
                mask[i : i + length] = b"\1" * length
        spans = [match.span() for match in re.finditer(b"\1+", mask)]
        results.append(
            (spans, bytes(byte for byte, removed in zip(content, mask) if not removed))
        )
    return results


def collapse_consecutive_duplicates(values: Iterable) -> list:
    """Collapse each run of equal values into a single value."""
    return [value for value, _ in groupby(values)]
