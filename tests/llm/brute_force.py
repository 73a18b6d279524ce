"""Brute-force reference implementations of the corpus operators."""

import re
from collections import Counter
from itertools import combinations

from tests.llm.corpora import split_words


def ngrams(words: list[str], length: int) -> list[tuple[str, ...]]:
    return [tuple(words[i : i + length]) for i in range(len(words) - length + 1)]


def find_repeated_positions(words: list[str], length: int) -> set[int]:
    counts = Counter(ngrams(words, length))
    starts = (i for i, ngram in enumerate(ngrams(words, length)) if counts[ngram] > 1)
    return {position for start in starts for position in range(start, start + length)}


def remove_duplicate_spans(rows: list[tuple], window: int) -> list[list[str]]:
    """For each `(doc_id, text)`, return the words outside any n-gram shared with a lower id."""
    min_doc_ids = {}
    for doc_id, text in rows:
        for ngram in ngrams(split_words(text), window) if doc_id is not None else ():
            min_doc_ids[ngram] = min(doc_id, min_doc_ids.get(ngram, doc_id))
    result = []
    for doc_id, text in rows:
        words, removed = split_words(text), set()
        for start, ngram in enumerate(ngrams(words, window)):
            if doc_id is not None and min_doc_ids[ngram] < doc_id:
                removed.update(range(start, start + window))
        result.append(
            [word for position, word in enumerate(words) if position not in removed]
        )
    return result


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return set(ngrams(words, min(5, len(words)))) if words else set()


def connected_components(nodes: list[int], are_linked) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    labels = {node: node for node in nodes}
    for a, b in combinations(nodes, 2):
        if labels[a] != labels[b] and are_linked(a, b):
            low, high = sorted((labels[a], labels[b]))
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels


def find_near_duplicates(rows: list[tuple]) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text) for doc_id, text in rows}

    def are_similar(a: int, b: int) -> bool:
        return bool(shingle_sets[a]) and 100 * len(
            shingle_sets[a] & shingle_sets[b]
        ) >= 75 * len(shingle_sets[a] | shingle_sets[b])

    labels = connected_components(list(shingle_sets), are_similar)
    return [
        (doc_id, len(shingle_sets[doc_id]), labels[doc_id], labels[doc_id] == doc_id)
        for doc_id in shingle_sets
    ]
