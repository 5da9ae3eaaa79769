"""Brute-force reference implementations of the corpus operators, over lists of (id, text) tuples."""

import math
import re
import string
from collections import Counter, defaultdict
from fractions import Fraction

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def merge_positions_into_spans(positions) -> list[dict]:
    """Merge consecutive positions into maximal half-open spans."""
    starts = sorted(position for position in positions if position - 1 not in positions)
    ends = sorted(
        position + 1 for position in positions if position + 1 not in positions
    )
    return [{"start": start, "end": end} for start, end in zip(starts, ends)]


def tokenize_words(text: str | None) -> tuple[str, ...]:
    return tuple(
        re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER))
    )


def reference_contamination_report(
    docs: list, items: list, window_size: int = 13
) -> list[dict]:
    item_ids_by_window = defaultdict(set)
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - window_size, 0) + 1 if words else 0):
            item_ids_by_window[words[start : start + window_size]].add(item_id)
    rows = []
    window_sizes = {len(window) for window in item_ids_by_window}
    for doc_id, text in docs:
        words = tokenize_words(text)
        hit_positions = set()
        matched_ids = set()
        for size in window_sizes:
            for start in range(len(words) - size + 1):
                if words[start : start + size] in item_ids_by_window:
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids_by_window[words[start : start + size]]
        rows.append(
            {
                "doc_id": doc_id,
                "n_words": len(words),
                "n_hit": len(hit_positions),
                "contaminated": bool(hit_positions)
                and 20 * len(hit_positions) >= len(words),
                "item_ids": sorted(matched_ids - {None}),
                "hit_spans": merge_positions_into_spans(hit_positions),
            }
        )
    return rows


def find_secrets_by_pattern(text: str | None) -> list[dict]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", re.compile(assignment_pattern, re.IGNORECASE | re.ASCII), 2, 12),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 18),
        ("hex", re.compile("[0-9a-f]+"), 0, 16),
    ]
    findings = [
        {"start": match.start(), "end": match.end(), "kind": kind}
        for kind, pattern, group, min_length in rules
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(findings, key=lambda secret: secret["start"])


def similarity_classes(docs: list, width: int, threshold: str) -> list[dict]:
    sets = []
    inverted_index = defaultdict(list)
    min_jaccard = Fraction(threshold)
    for row, (_, text) in enumerate(docs):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))
        sets.append(
            {tuple(words[i : i + width]) for i in range(max(len(words) - width, 0) + 1)}
            if words
            else set()
        )
        for shingle in sets[-1]:
            inverted_index[shingle].append(row)
    neighbors = []
    for row, shingles in enumerate(sets):
        overlaps = Counter(
            other
            for shingle in shingles
            for other in inverted_index[shingle]
            if other != row
        )
        neighbors.append(
            [
                other
                for other, n in overlaps.items()
                if n >= min_jaccard * (len(shingles) + len(sets[other]) - n)
            ]
        )

    component_ids = {}
    for row in range(len(docs)):
        if row not in component_ids:
            visited, frontier = {row}, {row}
            while (
                frontier := {other for node in frontier for other in neighbors[node]}
                - visited
            ):
                visited |= frontier
            min_doc_id = min(
                (docs[node][0] for node in visited if docs[node][0] is not None),
                default=None,
            )
            component_ids.update(dict.fromkeys(visited, min_doc_id))
    return [
        {
            "doc_id": doc_id,
            "n_shingles": len(sets[row]),
            "component_id": component_ids[row],
            "n_links": len(neighbors[row]),
        }
        for row, (doc_id, _) in enumerate(docs)
    ]


def reference_remove_repeats(docs: list, length: int) -> list[dict]:
    contents = [(text or "").encode() for _, text in docs]
    counts = Counter(
        content[i : i + length]
        for content in contents
        for i in range(len(content) - length + 1)
    )
    rows = []
    for (doc_id, _), content in zip(docs, contents):
        removed, span_end = set(), 0
        for i in range(len(content) - length + 1):
            if counts[content[i : i + length]] > 1:
                removed.update(range(max(i, span_end), span_end := i + length))
        rows.append(
            {
                "doc_id": doc_id,
                "n_bytes": len(content),
                "n_removed": len(removed),
                "removed_spans": merge_positions_into_spans(removed),
                "kept": bytes(
                    byte for i, byte in enumerate(content) if i not in removed
                ),
            }
        )
    return rows


def reference_source_targets(
    sizes: dict, weights: dict, budget: float, max_epochs: int
) -> dict:
    targets, remaining = {
        source: 0.0 for source in sizes if not weights.get(source)
    }, budget * sum(sizes.values())
    while pending_sources := sizes.keys() - targets.keys():
        total_weight = sum(weights[source] for source in pending_sources)
        shares = {
            source: remaining * weights[source] / total_weight
            for source in pending_sources
        }
        capped = {
            name: max_epochs * sizes[name]
            for name in shares
            if shares[name] > max_epochs * sizes[name]
        }
        targets |= capped or shares
        remaining -= sum(capped.values())
    return targets


def reference_top_k_inner_products(queries: list, vectors: list, k: int) -> list[dict]:
    rows = []
    for query_id, query in queries:
        scores = [
            (-sum(map(math.prod, zip(query, vector))), i)
            for i, vector in vectors
            if i != query_id
        ]
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], start=1):
            rows.append(
                {"query_id": query_id, "rank": rank, "vec_id": vec_id, "score": -score}
            )
    return rows
