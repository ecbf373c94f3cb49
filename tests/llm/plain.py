"""Naive reference implementations used to verify the operators."""

import re
from collections.abc import Iterable
from itertools import groupby

import numpy as np
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from curbwatch.llm.tokens import Vocabulary

WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SECRET_NAME_PATTERN = "(?ai)(password|passwd|secret|token|api_?key)"
# Each rule is (secret kind, regex, capture group of the value, minimum value length).
SECRET_RULES = (
    (
        "assign",
        SECRET_NAME_PATTERN + r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
)


def token_ids(texts: list[str | None], vocabulary: Vocabulary) -> list[list[int]]:
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    encodings = (
        tokenizer.encode(text or "", add_special_tokens=False) for text in texts
    )
    return [[*encoding.ids, vocabulary.end_id] for encoding in encodings]


def exact_nearest_neighbours(
    vectors: np.ndarray, query_ids: range, k: int
) -> list[tuple]:
    neighbours = []
    for query_id in query_ids:
        scores = (vectors * vectors[query_id]).sum(axis=1)
        ranked = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable").tolist()
            if vec_id != query_id
        ]
        neighbours += [
            (query_id, i + 1, vec_id, float(scores[vec_id]))
            for i, vec_id in enumerate(ranked[:k])
        ]
    return neighbours


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    pairs = {(query_id, vec_id) for query_id, _, vec_id, _ in actual}
    return sum(
        (query_id, vec_id) in pairs for query_id, _, vec_id, _ in expected
    ) / len(expected)


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - 3, min(len(words), 1)))
    hashes = [
        xxh64_intdigest(b" ".join(words[start : start + 4]), 42) for start in starts
    ]
    bit_counts = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    ).sum(axis=0)
    return signed(
        sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))
    )


def pairs_within_radius(fingerprints: list[int], radius: int) -> list[list[int]]:
    """Return the index pairs of all fingerprints within the given Hamming distance."""
    bits = np.array(fingerprints, np.int64).view(np.uint64)
    return np.argwhere(np.bitwise_count(bits[:, None] ^ bits) <= radius).tolist()


def component_labels(num_nodes: int, edges: Iterable[Iterable[int]]) -> list[int]:
    labels = np.arange(num_nodes)
    for src, dst in edges:
        labels[labels == max(labels[src], labels[dst])] = min(labels[src], labels[dst])
    return labels.tolist()


def find_words(text: str | None) -> list[re.Match]:
    return list(WORD_PATTERN.finditer((text or "").encode().lower().decode()))


def contamination(
    texts: list[str | None], items: list[tuple], ngram_size: int = 10
) -> list[tuple]:
    """Return (word count, matched word count, item IDs, spans) per text by checking each n-gram."""
    ngram_index: dict[tuple, set[str]] = {}
    for item_id, text in items:
        words = tuple(match[0] for match in find_words(text))
        for start in range(max(len(words) - ngram_size + 1, min(len(words), 1))):
            item_key = "" if item_id is None else str(item_id)
            ngram_index.setdefault(words[start : start + ngram_size], set()).add(
                item_key
            )
    lengths = set(map(len, ngram_index))

    def find_overlap(matches: list[re.Match]) -> tuple:
        words = tuple(match[0] for match in matches)
        hit_positions = set()
        item_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if matched_ids := ngram_index.get(words[start : start + length]):
                    hit_positions.update(range(start, start + length))
                    item_ids |= matched_ids
        runs = [
            list(run)
            for is_hit, run in groupby(range(len(words)), hit_positions.__contains__)
            if is_hit
        ]
        spans = [(matches[run[0]].start(), matches[run[-1]].end()) for run in runs]
        return len(words), len(hit_positions), sorted(item_ids), spans

    return [find_overlap(find_words(text)) for text in texts]


def secret_spans(text: str | None, whole: bool = False) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span(0 if whole else group))
        for kind, pattern, group, min_length in SECRET_RULES
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])
