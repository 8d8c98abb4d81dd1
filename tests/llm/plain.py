"""Straightforward single-machine versions that the operators are compared with."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import xxhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def quality(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    seen, covered = Counter(windows), set()
    for i, w in enumerate(windows):
        if seen[w] > 1:
            covered.update(range(i, i + 8))
    lines = [x for x in text.split("\n") if WORD.search(x)]
    failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(covered), failed)


FORMATS = [
    ("assign", re.compile(r"((?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|"
                          r"[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY]))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"),
     2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20), ("hex", re.compile(r"[0-9a-f]+"), 0, 24)]


def secrets(text):
    found = []
    for rank, (kind, pattern, group, least) in enumerate(FORMATS):
        found += [(m.start(), rank, kind, m.end()) for m in pattern.finditer(text or "") if len(m[group]) >= least]
    return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found)]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def repeated_passages(docs, window=13):
    """docs: (id, text) with distinct ids."""
    first, out = {}, {}
    split = {i: WORD.findall(t or "") for i, t in docs}
    for i in sorted(split):
        for k in range(len(split[i]) - window + 1):
            first.setdefault(tuple(split[i][k:k + window]), i)
    for i, words in split.items():
        gone = set()
        for k in range(len(words) - window + 1):
            if first[tuple(words[k:k + window])] < i:
                gone.update(range(k, k + window))
        kept = [w for k, w in enumerate(words) if k not in gone]
        out[i] = (len(words), len(gone), " ".join(kept))
    return out


def simhash(text, size=3):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def components(values, near):
    """Smallest id reachable; values: id -> value, near(a, b) says whether two are linked."""
    ids, label = sorted(values), {}
    for start in ids:
        if start in label:
            continue
        label[start], todo = start, [start]
        while todo:
            at = todo.pop()
            for other in ids:
                if other not in label and near(values[at], values[other]):
                    label[other] = start
                    todo.append(other)
    return label


def containment(item, text, size=5):
    a, b = (re.findall(r"\w+", (t or "").lower()) for t in (item, text))
    size = min(size, len(a))
    if not a:
        return 0.0
    own, other = ({tuple(w[i:i + size]) for i in range(len(w) - size + 1)} for w in (a, b))
    return len(own & other) / len(own)


def conversation(rows):
    """rows: (turn, role, text) of one conversation."""
    rows = sorted(rows, key=lambda r: (r[0], r[1] or "", r[2] or ""))
    every = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in rows)
    learned = "".join(text or "" for _, role, text in rows if role == "assistant")
    return len(rows), sha(every), len(learned), sha(learned)


def by_key(pairs):
    out = defaultdict(list)
    for key, value in pairs:
        out[key].append(value)
    return out
