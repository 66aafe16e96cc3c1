"""Plain single-machine models of what the corpus operators return."""

import hashlib
import re
from collections import defaultdict

WORD = re.compile(r"[^\x20\x09-\x0D]+")
BLANKS = "\x20\t\n\x0b\x0c\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingles(text, width):
    words = WORD.findall((text or "").translate(LOWER))
    if not words:
        return frozenset()
    width = min(width, len(words))
    return frozenset(tuple(words[i : i + width]) for i in range(len(words) - width + 1))


def groups(docs, width=2, percent=80):
    """{doc_id: (set size, component)} by comparing all pairs of documents
    that share a shingle."""
    sets = {d: shingles(t, width) for d, t in docs}
    parent = {d: d for d in sets}

    def root(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    lists = defaultdict(list)
    for d, s in sets.items():
        # Two sets of this similarity share one of any (1 - similarity) part.
        for x in sorted(s, key=lambda x: hashlib.md5(repr(x).encode()).digest())[: len(s) * (100 - percent) // 100 + 1]:
            lists[x].append(d)
    seen = set()
    for members in lists.values():
        for i, a in enumerate(members):
            for b in members[i + 1 :]:
                x, y = sets[a], sets[b]
                if (a, b) in seen or min(len(x), len(y)) * 100 < percent * max(len(x), len(y)):
                    continue
                seen.add((a, b))
                if 100 * len(x & y) >= percent * len(x | y):
                    r, s = sorted((root(a), root(b)))
                    parent[s] = r
    return {d: (len(s), root(d)) for d, s in sets.items()}


def line_removal(docs, least=10):
    """{doc_id: (lines, dropped, remaining text)}."""
    key = lambda line: line.strip(BLANKS).translate(LOWER)
    first = {}
    for d, t in docs:
        for line in (t or "").split("\n"):
            k = key(line)
            first[k] = min(first.get(k, d), d)
    out = {}
    for d, t in docs:
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(key(x)) < least or first[key(x)] == d]
        out[d] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


FORMS = [
    ("assign", re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A), 2, 8),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 32),
]


def known_secrets(text):
    """Spans (start, order of the form, end, name) of the known forms."""
    return sorted(
        (m.start(), i, m.end(), name)
        for i, (name, pattern, group, least) in enumerate(FORMS)
        for m in pattern.finditer(text or "")
        if len(m[group]) >= least
    )


def listed(found):
    return ",".join(f"{name}:{start}:{end}" for start, _, end, name in found)
