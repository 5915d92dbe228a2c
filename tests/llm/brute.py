"""Plain restatements of what the operators compute, one text or one pair at a time."""

from __future__ import annotations

import re
from collections import Counter

from xxhash import xxh64_intdigest

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text):
    return WORD.findall(text or "")


def quality(text):
    text = text or ""
    found = words(text)
    windows = [tuple(found[i : i + 8]) for i in range(len(found) - 7)]
    counts = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if words(x)]
    failed = len(found) < 20 or 100 * len(repeated) > 30 * len(found)
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(found), sum(map(len, found)), symbols, len(lines) - len(set(lines)), len(repeated), failed


def simhash(text):
    found = words("".join(c.lower() if c.isascii() else c for c in text or ""))
    shingles = [found[i : i + 3] for i in range(len(found) - 2)] if len(found) >= 3 else [found] * bool(found)
    hashes = [xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints):
    """The smallest key reachable from each, over links of at most three bits."""
    root = {k: k for k in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3 and root[b] < root[a]:
                    root[a], changed = root[b], True
    return root


def without_repeats(texts, size=35):
    """(number of words, kept words) of each text, less all windows that start twice."""
    split = [words(t) for t in texts]
    counts = Counter(tuple(w[i : i + size]) for w in split for i in range(len(w) - size + 1))
    out = []
    for w in split:
        gone = {i + k for i in range(len(w) - size + 1) if counts[tuple(w[i : i + size])] > 1 for k in range(size)}
        out.append((len(w), [x for i, x in enumerate(w) if i not in gone]))
    return out


def similar_groups(texts, size=4, percent=85):
    """(number of shingles, smallest position reachable over links) of each text."""
    sets = []
    for text in texts:
        w = words("".join(c.lower() if c.isascii() else c for c in text or ""))
        sets.append({tuple(w[i : i + size]) for i in range(len(w) - size + 1)} if len(w) >= size else {tuple(w)} if w else set())
    root = list(range(len(texts)))
    linked = [(i, j) for i in root for j in root[:i] if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])]
    changed = True
    while changed:
        changed = False
        for i, j in linked:
            if root[i] != root[j]:
                root[i] = root[j] = min(root[i], root[j])
                changed = True
    return [(len(s), r) for s, r in zip(sets, root)]


def tiles(doc, item, least):
    """Greedy string tiling by its definition: the longest stretch of unmarked words that both share, time and again."""
    in_doc, in_item, found = set(), set(), []
    while True:
        best = (0, 0, 0)
        for d in range(len(doc)):
            for i in range(len(item)):
                n = 0
                while d + n < len(doc) and i + n < len(item) and doc[d + n] == item[i + n] and d + n not in in_doc and i + n not in in_item:
                    n += 1
                best = min(best, (-n, d, i))
        if -best[0] < least:
            return found
        in_doc.update(range(best[1], best[1] - best[0]))
        in_item.update(range(best[2], best[2] - best[0]))
        found.append((best[1], best[2], -best[0]))
