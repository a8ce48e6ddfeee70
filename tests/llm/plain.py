"""Naive pure-Python reference implementations of the operators, intended for small inputs."""

import hashlib
import re
from collections import Counter
from itertools import combinations


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def lowercase_ascii(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def windows(items: list, size: int) -> list[tuple]:
    return [
        tuple(items[start : start + size]) for start in range(len(items) - size + 1)
    ]


def deduplicate_substrings(
    texts: list[str | None], ngram_size: int
) -> list[tuple[int, int, str]]:
    """Return (word count, removed word count, deduplicated text) for each text."""
    seen, results = set(), []
    for tokens in map(words, texts):
        removed_positions = set()
        for start, ngram in enumerate(windows(tokens, ngram_size)):
            if ngram in seen:
                removed_positions.update(range(start, start + ngram_size))
            seen.add(ngram)
        remaining_tokens = [
            token for i, token in enumerate(tokens) if i not in removed_positions
        ]
        results.append(
            (len(tokens), len(removed_positions), " ".join(remaining_tokens))
        )
    return results


def compute_ngram_overlap(
    texts: list, items: list[tuple], ngram_size: int
) -> list[tuple[int, int, list[str]]]:
    """Return (word count, matched word count, matched benchmark item IDs) for each text."""

    def tokenize(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))

    item_ids_by_ngram = {}
    for item_id, text in items:
        for ngram in (
            windows(tokenize(text), min(ngram_size, len(tokenize(text))))
            if tokenize(text)
            else ()
        ):
            item_ids_by_ngram.setdefault(ngram, set()).add(item_id)
    results = []
    lengths = set(map(len, item_ids_by_ngram))
    for tokens in map(tokenize, texts):
        hit_positions, matched_ids = set(), set()
        for length in lengths:
            for start, ngram in enumerate(windows(tokens, length)):
                if ngram in item_ids_by_ngram:
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_ngram[ngram]
        results.append(
            (len(tokens), len(hit_positions), sorted(map(str, matched_ids - {None})))
        )
    return results


def shingles(text: str | None, size: int) -> set[tuple]:
    tokens = words(lowercase_ascii(text))
    return set(windows(tokens, min(size, len(tokens)))) if tokens else set()


def find_connected_components(
    texts: list[str | None], shingle_size: int, threshold_pct: int
) -> list[int]:
    """Label each text with the lowest index in its component of the Jaccard similarity graph."""
    shingle_sets, labels = [shingles(text, shingle_size) for text in texts], list(
        range(len(texts))
    )
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= threshold_pct * (
            len(left) + len(right) - overlap
        ):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return labels


def statistics(text: str | None) -> tuple[int, int, int, int, int]:
    """Count words, characters in words, symbols, duplicate lines and words in repeated 8-grams."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngram_counts = Counter(windows(tokens, 8))
    starts = [
        start
        for start, ngram in enumerate(windows(tokens, 8))
        if ngram_counts[ngram] > 1
    ]
    repeated = {position for start in starts for position in range(start, start + 8)}
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def find_core_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(span: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", span)]

    def passes_luhn(span: str) -> bool:
        terms = (
            digit * (1 + i % 2)
            for i, digit in enumerate(reversed(extract_digits(span)))
        )
        return sum(term - 9 * (term > 9) for term in terms) % 10 == 0

    detectors = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda span: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda span: max(map(int, span.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda span: 13 <= len(extract_digits(span)) <= 19 and passes_luhn(span),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda span: 9 <= len(extract_digits(span)) <= 15,
        ),
    }
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
