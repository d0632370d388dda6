"""Brute-force reference implementations of the corpus operators."""

import itertools
import re
from collections import Counter, defaultdict
from collections.abc import Iterable


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_ngrams(words: list[str], width: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def find_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in ids}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def deduplicate_passages(
    texts: dict[int, str | None], width: int
) -> dict[int, list[str]]:
    seen, remaining_words = set(), {}
    for doc_id in sorted(texts):
        words, removed_positions = words_of(texts[doc_id]), set()
        for start, ngram in enumerate(get_ngrams(words, width)):
            if ngram in seen:
                removed_positions.update(range(start, start + width))
            seen.add(ngram)
        remaining_words[doc_id] = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
    return remaining_words


def get_shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    words = words_of((text or "").encode().lower().decode())
    return set(get_ngrams(words, min(width, len(words)))) if words else set()


def cluster_by_jaccard(texts: dict[int, str | None], width: int) -> dict[int, int]:
    shingle_sets = {doc_id: get_shingles(text, width) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id, shingles in shingle_sets.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    intersection_sizes = Counter(
        pair
        for ids in inverted_index.values()
        for pair in itertools.combinations(ids, 2)
    )
    edges = [
        (left, right)
        for (left, right), n in intersection_sizes.items()
        if 100 * n >= 80 * (len(shingle_sets[left]) + len(shingle_sets[right]) - n)
    ]
    return find_connected_components(texts, edges)


def compute_quality_counts(text: str | None) -> tuple[int, ...]:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = get_ngrams(words, 5)
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
