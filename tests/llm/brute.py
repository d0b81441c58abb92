"""Plain single-machine versions of the text operators, for comparison with small inputs."""

import hashlib
import math
import re
from collections import Counter, defaultdict

import xxhash

SPACE = r"[^\x20\x09-\x0D]+"


def lower_ascii(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def simhash(text):
    words = re.findall(SPACE, lower_ascii(text))
    if not words:
        return 0
    k = min(3, len(words))
    h = [xxhash.xxh64_intdigest(" ".join(words[i : i + k]).encode(), 42) for i in range(len(words) - k + 1)]
    return sum(1 << b for b in range(64) if sum(x >> b & 1 for x in h) * 2 > len(h))


def components(prints, distance=3):
    """Smallest id reachable for each (id, fingerprint)."""
    values = sorted({f for _, f in prints})
    root = {f: f for f in values}

    def find(f):
        while root[f] != f:
            f = root[f]
        return f

    for i, a in enumerate(values):
        for b in values[i + 1 :]:
            if (a ^ b).bit_count() <= distance:
                root[max(find(a), find(b))] = min(find(a), find(b))
    ids = defaultdict(list)
    for d, f in prints:
        ids[find(f)].append(d)
    return {(d, f): min((x for x in ids[find(f)] if x is not None), default=None) for d, f in prints}


def repeats(texts, length=400):
    """(bytes, removed, runs, digest of the rest) per text."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(hash(d[i : i + length]) for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if seen[hash(d[i : i + length])] > 1:
                gone[i : i + length] = b"\1" * length
        runs = len(re.findall(b"\1+", bytes(gone)))
        out.append((len(d), sum(gone), runs, hashlib.sha256(bytes(b for b, g in zip(d, gone) if not g)).hexdigest()))
    return out


def contained(docs, items, threshold=0.8, n=5):
    def parts(text):
        w = re.findall(r"[^\W_]+", (text or "").lower())
        return {" ".join(w[i : i + n]) for i in range(len(w) - n + 1)} if len(w) >= n else {" ".join(w)} - {""}

    own = [(i, parts(t)) for i, t in items]
    found = set()
    for d, t in docs:
        p = parts(t)
        found |= {(d, i) for i, q in own if q and len(p & q) >= threshold * len(q) - 1e-9}
    return found


def phrase_places(text, phrases):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))
    found = []
    for phrase, label in phrases.items():
        p = phrase.split()
        found += [(i, label) for i in range(len(words) - len(p) + 1) if words[i : i + len(p)] == p]
    return len(words), sorted(found)


def top_k(rows, queries, k):
    """rows, queries: (id, ints)."""
    out = []
    for q, v in queries:
        scores = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in rows if i != q and len(w) == len(v))
        out += [(q, r + 1, i, -s) for r, (s, i) in enumerate(scores[:k])]
    return sorted(out)


def trie(conversations):
    """conversations: {id: [(role, text)]}; (conv_id, depth, parent_conv_id, members, children, leaves, saved, ends) per node."""
    members, ends = defaultdict(list), defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
        ends[tuple(turns)].append(c)
    children = Counter(p[:-1] for p in members if p)
    leaves, saved = Counter(), Counter()
    for p, m in members.items():
        for d in range(len(p) + 1):
            leaves[p[:d]] += p not in children
            saved[p[:d]] += (len(m) - 1) * len(p[-1][1].encode()) if p else 0
    return [(min(m), len(p), min(members[p[:-1]]) if p else None, len(m), children[p], leaves[p], saved[p], sorted(ends[p])) for p, m in members.items()]


def hard_negatives(rows, is_anchor, positives=5, negatives=5):
    """rows: (id, label, ints)."""
    out = []
    for a, label, v in filter(is_anchor, rows):
        scores = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, other, w in rows if i != a and len(w) == len(v))
        for p, positive, _ in [s for s in scores if s[2] == label][:positives]:
            window = [s for s in scores if s[2] != label and 80 * -p <= 100 * -s[0] <= 100 * -p]
            out += [(a, positive, r + 1, i, -p, -s) for r, (s, i, _) in enumerate(window[:negatives])]
    return sorted(out)


def shingle_groups(docs, n=4, percent=80):
    """(id, set size, smallest id reachable) per (id, text)."""
    sets = []
    for _, text in docs:
        w = re.findall(SPACE, lower_ascii(text))
        sets.append({tuple(w[i : i + n]) for i in range(max(1, len(w) - n + 1))} if w else set())
    root = list(range(len(docs)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                root[find(i)] = find(j)
    ids = defaultdict(list)
    for i, (d, _) in enumerate(docs):
        ids[find(i)].append(d)
    return [(d, len(s), min((x for x in ids[find(i)] if x is not None), default=None)) for i, ((d, _), s) in enumerate(zip(docs, sets))]


def ascii_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").lower())


def notice_places(text, notices, threshold):
    """(notice, first word, last word, words shared) of every run of words that meets a notice."""
    words, found = ascii_words(text), []
    for k, (_, wording) in enumerate(notices):
        own = ascii_words(wording)
        distinct = list(dict.fromkeys(own))
        for i, first in enumerate(words):
            if first in distinct:
                run = words[i : i + math.ceil(len(own) / threshold)]
                at = [run.index(w) for w in distinct if w in run]
                shared = len(at) - sum(b < a for a, b in zip(at, at[1:]))
                if shared >= threshold * len(distinct) - 1e-9:
                    found.append((k, i, i + max(at), shared))
    return found
