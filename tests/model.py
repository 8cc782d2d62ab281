"""Plain-Python models of the scores, used as brute-force references in tests."""

from collections import defaultdict
from itertools import combinations


def exact_jaccard(views):
    """Unique-reader Jaccard of every co-viewed pair from ``(document, reader)`` tuples."""
    audience = defaultdict(set)
    for doc, user in views:
        if doc is not None and user is not None:
            audience[doc].add(user)
    docs_of = defaultdict(set)
    for doc, users in audience.items():
        for u in users:
            docs_of[u].add(doc)
    common = defaultdict(int)
    for docs in docs_of.values():
        for a, b in combinations(sorted(docs), 2):
            common[(a, b)] += 1
    return {(a, b): c / (len(audience[a]) + len(audience[b]) - c)
            for (a, b), c in common.items()}


def row_jaccard(views):
    """Row-counting score of every co-visited pair, as the original scorer computed it."""
    total = defaultdict(int)
    m = defaultdict(int)
    for doc, user in views:
        if doc is None:
            continue
        total[doc] += 1
        if user is not None:
            m[(user, doc)] += 1
    per_user = defaultdict(dict)
    for (u, d), n in m.items():
        per_user[u][d] = n
    common = defaultdict(int)
    for docs in per_user.values():
        for a, b in combinations(sorted(docs), 2):
            common[(a, b)] += docs[a] * docs[b]
    out = {}
    for (a, b), c in common.items():
        den = total[a] + total[b] - c
        out[(a, b)] = float("inf") if den == 0 else c / den
    return out
