"""Brute-force reference implementations of the corpus operators. Texts are keyed by document ID."""

import re
from collections import Counter, defaultdict
from fractions import Fraction


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def compute_base_counts(text: str | None) -> tuple[int, ...]:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def get_shingles(text: str | None, length: int) -> frozenset[bytes]:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - length, 0) + 1) if words else []
    return frozenset(b" ".join(words[start : start + length]) for start in starts)


def find_jaccard_pairs(
    shingle_sets: dict, threshold: str
) -> list[tuple[int, int, float]]:
    inverted_index, pairs = defaultdict(list), []
    numerator, denominator = Fraction(threshold).as_integer_ratio()
    for doc_id, shingles in sorted(shingle_sets.items()):
        for other_id, overlap in Counter(
            match_id for shingle in shingles for match_id in inverted_index[shingle]
        ).items():
            union_size = len(shingles) + len(shingle_sets[other_id]) - overlap
            if overlap * denominator >= numerator * union_size:
                pairs.append((other_id, doc_id, overlap / union_size))
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    return pairs


def find_jaccard_groups(
    texts: dict, length: int, threshold: str
) -> dict[int, tuple[int, int]]:
    """Map each document ID to its shingle count and the smallest ID in its connected component."""
    shingle_sets = {
        doc_id: get_shingles(text, length) for doc_id, text in texts.items()
    }
    parent = {doc_id: doc_id for doc_id in texts}

    def find_root(doc_id: int) -> int:
        while parent[doc_id] != doc_id:
            doc_id = parent[doc_id]
        return doc_id

    for left_id, right_id, _ in find_jaccard_pairs(shingle_sets, threshold):
        min_root, max_root = sorted([find_root(left_id), find_root(right_id)])
        parent[max_root] = min_root
    return {
        doc_id: (len(shingles), find_root(doc_id))
        for doc_id, shingles in shingle_sets.items()
    }


def deduplicate_word_spans(texts: dict, window: int) -> dict[int, list[str]]:
    seen, deduplicated = set(), {}
    for doc_id in sorted(texts):
        words, duplicate_positions = words_of(texts[doc_id]), set()
        for start in range(len(words) - window + 1):
            ngram = " ".join(words[start : start + window])
            if ngram in seen:
                duplicate_positions.update(range(start, start + window))
            seen.add(ngram)
        deduplicated[doc_id] = [
            word for i, word in enumerate(words) if i not in duplicate_positions
        ]
    return deduplicated


def levenshtein(left, right) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def lcs_length(left, right) -> int:
    row = [0] * (len(right) + 1)
    for a in left:
        prev_row, row = row, [0]
        for j, b in enumerate(right, 1):
            row.append(max(prev_row[j], row[-1], prev_row[j - 1] + (a == b)))
    return row[-1]


def deduplicate_lines(
    texts: dict, max_edits: int, unit: str, min_length: int
) -> dict[int, str]:
    def is_duplicate(left, right) -> bool:
        meets_min_length = min(len(left), len(right)) >= min_length
        is_candidate = meets_min_length and abs(len(left) - len(right)) <= max_edits
        return left == right or (is_candidate and levenshtein(left, right) <= max_edits)

    seen, deduplicated = [], {}
    for doc_id in sorted(texts):
        lines = []
        for line in texts[doc_id].split("\n"):
            tokens = words_of(line) if unit == "word" else line
            if not words_of(line) or not any(
                is_duplicate(tokens, other) for other in seen
            ):
                lines.append(line)
            if words_of(line):
                seen.append(tokens)
        deduplicated[doc_id] = "\n".join(lines)
    return deduplicated


def pattern_secrets(text: str | None) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", f"(?ai){assignment_pattern}", 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in [*rules, ("hex", "[0-9a-f]+", 0, 24)]
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])
