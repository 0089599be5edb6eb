"""Naive Python reference implementations of the corpus operators, used to compute expected test results."""

import math
import re
import struct
import zlib
from collections import Counter, defaultdict
from collections.abc import Callable, Sequence
from itertools import combinations

import xxhash
from tokenizers import Tokenizer

from marketloom.llm.tokens import Vocabulary

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def token_ids(vocabulary: Vocabulary, texts: Sequence[str | None]) -> list[list[int]]:
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, vocabulary.end_id]
        for text in texts
    ]


def checksum(ids: Sequence[int]) -> int:
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


def remove_duplicate_spans(
    texts: Sequence[str | None], size: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Return the removed spans and remaining bytes for each text."""
    contents = [(text or "").encode() for text in texts]
    counts = Counter(
        content[start : start + size]
        for content in contents
        for start in range(len(content) - size + 1)
    )
    results = []
    for content in contents:
        duplicate_mask = bytearray(len(content))
        for start in range(len(content) - size + 1):
            if counts[content[start : start + size]] > 1:
                duplicate_mask[start : start + size] = b"x" * size
        spans = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        results.append(
            (
                spans,
                bytes(
                    byte
                    for byte, is_duplicate in zip(content, duplicate_mask)
                    if not is_duplicate
                ),
            )
        )
    return results


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> int:
    gaps = []
    for length in sorted(lengths, reverse=True):
        best_gap = min((gap for gap in gaps if gap >= length), default=capacity)
        if best_gap < capacity:
            gaps.remove(best_gap)
        gaps.append(best_gap - length)
    return len(gaps)


def _is_valid_pii(kind: str, value: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if kind == "ip":
        return all(float(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        luhn_sum = sum(digits[::-2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
        )
        return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def find_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    matches = [
        (kind, match)
        for kind, pattern in PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    ]
    spans = [
        (kind, *match.span())
        for kind, match in matches
        if _is_valid_pii(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def simhash(text: str | None, shingle_size: int = 3) -> int:
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        tokens[i : i + shingle_size]
        for i in range(max(len(tokens) - shingle_size + 1, 1))
        if tokens
    ]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def group_by_hamming_distance(
    fingerprints: Sequence[int], max_distance: int
) -> dict[int, frozenset]:
    groups = {value: frozenset([value]) for value in fingerprints}
    for first, second in combinations(list(groups), 2):
        if ((first ^ second) % 2**64).bit_count() <= max_distance:
            merged = groups[first] | groups[second]
            groups.update(dict.fromkeys(merged, merged))
    return groups


def compute_text_stats(text: str | None) -> tuple[int, int, int, int, int]:
    """Count words, characters in words, symbols, duplicate lines and words in repeated trigrams."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def _build_smoothed_model(
    counts: Counter, backoff: Callable[[tuple], float]
) -> Callable[[tuple], float]:
    counts_of_counts, discounts = Counter(counts.values()), [0, 0.5, 1.0, 1.5]
    if all(counts_of_counts[k] for k in range(1, 5)):
        scale = counts_of_counts[1] / (counts_of_counts[1] + 2 * counts_of_counts[2])
        estimated = [
            k - (k + 1) * scale * counts_of_counts[k + 1] / counts_of_counts[k]
            for k in (1, 2, 3)
        ]
        discounts = [0, *estimated] if min(estimated) > 0 else discounts
    totals = defaultdict(int)
    backoff_mass = defaultdict(float)
    for ngram, count in counts.items():
        totals[ngram[:-1]] += count
        backoff_mass[ngram[:-1]] += discounts[min(count, 3)]

    def probability(ngram: tuple) -> float:
        if not totals[ngram[:-1]]:
            return backoff(ngram[1:])
        return (
            counts[ngram]
            - discounts[min(counts[ngram], 3)]
            + backoff_mass[ngram[:-1]] * backoff(ngram[1:])
        ) / totals[ngram[:-1]]

    return probability


def _trigrams(text: str | None) -> list[tuple]:
    padded = [" start", " start", *words((text or "").lower()), " end"]
    return list(zip(padded, padded[1:], padded[2:]))


def fit_kneser_ney(
    train_texts: Sequence[str | None], vocab_size: int
) -> Callable[[str | None], float | None]:
    """Fit a trigram model with the standard Kneser-Ney recursion and return its perplexity function."""
    trigrams = Counter(ngram for text in train_texts for ngram in _trigrams(text))
    bigrams = Counter(ngram[1:] for ngram in trigrams)
    unigrams = Counter(ngram[1:] for ngram in bigrams)
    probability = _build_smoothed_model(
        trigrams,
        _build_smoothed_model(
            bigrams, _build_smoothed_model(unigrams, lambda _: 1 / vocab_size)
        ),
    )

    def perplexity(text: str | None) -> float | None:
        log_probs = [math.log(probability(ngram)) for ngram in _trigrams(text)]
        return (
            math.exp(-sum(log_probs) / len(log_probs)) if len(log_probs) > 1 else None
        )

    return perplexity
