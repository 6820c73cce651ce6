"""Brute-force reference implementations of the corpus operators."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from itertools import combinations

from tests.llm.corpora import Document


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def grams(words: Sequence, size: int) -> list[tuple]:
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


def compute_text_metrics(text: str | None) -> tuple[int, int, int, int, int]:
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngram_counts = Counter(grams(words, 5))
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(grams(words, 5))
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def remove_frequent_lines(documents: Sequence[Document], limit: int) -> list[list[str]]:
    def normalize_line(line: str) -> str:
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    doc_frequencies = Counter(
        key
        for _, text in set(documents)
        for key in set(map(normalize_line, (text or "").split("\n")))
        if key
    )
    return [
        [
            line
            for line in (text or "").split("\n")
            if doc_frequencies[normalize_line(line)] < limit
        ]
        for _, text in documents
    ]


def find_core_pii(text: str | None) -> list[str]:
    def extract_digits(value: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_valid_card_number(value: str) -> bool:
        reversed_digits = extract_digits(value)[::-1]
        luhn_sum = sum(reversed_digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2]
        )
        return 16 <= len(reversed_digits) <= 19 and luhn_sum % 10 == 0

    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: all(float(octet) <= 255 for octet in value.split(".")),
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_valid_card_number),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        f"{pii_type}:{match.start()}:{match.end()}"
        for pii_type, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def remove_duplicate_spans(
    documents: Sequence[Document], width: int
) -> list[tuple[int, bytes]]:
    """Return the number of removed spans and the remaining bytes for each document."""
    min_doc_id_by_window: dict[bytes, int] = {}
    for doc_id, data in sorted(
        (doc_id, (text or "").encode())
        for doc_id, text in documents
        if doc_id is not None
    ):
        for start in range(len(data) - width + 1):
            min_doc_id_by_window.setdefault(data[start : start + width], doc_id)
    results = []
    for doc_id, text in documents:
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - width + 1 if doc_id is not None else 0):
            if min_doc_id_by_window[data[start : start + width]] < doc_id:
                removal_mask[start : start + width] = b"\x01" * width
        results.append(
            (
                len(re.findall(b"\x01+", removal_mask)),
                bytes(b for b, is_removed in zip(data, removal_mask) if not is_removed),
            )
        )
    return results


def shingle_set(text: str | None, size: int) -> frozenset[tuple]:
    words = split_on_whitespace(ascii_lower(text))
    return frozenset(grams(words, min(size, len(words))) if words else ())


def connected_component_labels(
    sets: Sequence[frozenset], threshold_percent: int
) -> list[int]:
    """Label each set with the lowest index in its connected component of the Jaccard similarity graph."""
    labels = list(range(len(sets)))
    for (i, a), (j, b) in combinations(enumerate(sets), 2):
        if (
            labels[i] != labels[j]
            and a
            and 100 * len(a & b) >= threshold_percent * len(a | b)
        ):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return labels


def find_benchmark_matches(
    texts: Sequence[str | None], benchmark_items: Sequence[Document], ngram_size: int
) -> list[tuple[int, int, list]]:
    """Return the word count, matched word count and matching benchmark item ids for each text."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, item_text in benchmark_items:
        if words := plain_words(item_text):
            for ngram in grams(words, min(ngram_size, len(words))):
                item_ids_by_ngram[ngram].add(item_id)
    results = []
    for words in map(plain_words, texts):
        matched_positions, matched_item_ids = set(), set()
        for size in set(map(len, item_ids_by_ngram)):
            for start, ngram in enumerate(grams(words, size)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + size))
                    matched_item_ids |= item_ids_by_ngram[ngram] - {None}
        results.append(
            (len(words), len(matched_positions), sorted(map(str, matched_item_ids)))
        )
    return results


def unigram_scores(
    training_texts: Sequence[str | None], texts: Sequence[str | None]
) -> list[tuple[int, int, float]]:
    """Return the token count, in-vocabulary token count and smoothed log10 probability for each text."""

    def tokenize(text: str | None) -> list[str | None]:
        return [*split_on_whitespace(ascii_lower(text)), None]

    token_counts = Counter(token for text in training_texts for token in tokenize(text))
    smoothed_total = token_counts.total() + 0.1 * (len(token_counts) + 1)
    return [
        (
            len(frequencies),
            sum(map(bool, frequencies)),
            sum(math.log10((count + 0.1) / smoothed_total) for count in frequencies),
        )
        for frequencies in (
            [token_counts[token] for token in tokenize(text)] for text in texts
        )
    ]
