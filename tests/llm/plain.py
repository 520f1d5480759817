"""Plain Python versions of what the corpus operators compute, for comparison."""

from __future__ import annotations

import base64
import hashlib
import heapq
import math
import re
from collections import Counter, defaultdict

SPACES = r"[^\x20\x09-\x0D]+"
ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text, pattern=SPACES):
    return re.findall(pattern, (text or "").translate(ASCII_LOWER))


def base_scores(texts, training):
    counts = Counter()
    for text in training:
        counts.update([*words(text), None])
    total, distinct = sum(counts.values()), len(counts)
    scores = {}
    for key, text in texts.items():
        tokens = [*words(text), None]
        score = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (distinct + 1))) for t in tokens)
        scores[key] = (len(tokens), sum(counts[t] > 0 for t in tokens), score)
    return total, scores


def shingles(text, width=5):
    w = words(text)
    return {tuple(w[i : i + width]) for i in range(max(1, len(w) - width + 1))} if w else set()


def groups(texts, percent=75):
    """(set size, smallest linked id) for each id, from all pairs that share a shingle."""
    sets = {k: shingles(t) for k, t in texts.items()}
    lists = defaultdict(list)
    for k, s in sets.items():
        for x in s:
            lists[x].append(k)
    shared = Counter()
    for members in lists.values():
        for i, a in enumerate(members):
            for b in members[i + 1 :]:
                shared[a, b] += 1
    root = {k: k for k in texts}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for (a, b), n in shared.items():
        if 100 * n >= percent * (len(sets[a]) + len(sets[b]) - n):
            a, b = find(a), find(b)
            root[max(a, b)] = min(a, b)
    return {k: (len(sets[k]), find(k)) for k in texts}


def archive(pages):
    owner = {}
    for page, html in pages.items():
        owner[html or ""] = max(page, owner.get(html or "", page))
    found = {}
    for page, html in pages.items():
        data, first = (html or "").encode(), owner[html or ""]
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        found[page] = (len(data), digest, "response" if page == first else "revisit", None if page == first else first)
    return found


def overlap(texts, items, width=10):
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    windows = defaultdict(set)
    for item, text in items:
        w = words(text, pattern)
        for i in range(max(1, len(w) - width + 1) if w else 0):
            windows[tuple(w[i : i + width])].add(str(item))
    sizes = {len(w) for w in windows}
    found = {}
    for key, text in texts.items():
        w, hit, seen = words(text, pattern), set(), set()
        for size in sizes:
            for i in range(len(w) - size + 1):
                if owners := windows.get(tuple(w[i : i + size])):
                    hit |= set(range(i, i + size))
                    seen |= owners
        found[key] = (len(w), len(hit), len(seen), hashlib.sha256(",".join(sorted(seen)).encode()).hexdigest(), bool(hit))
    return found


def quality(text):
    text = text or ""
    w = re.findall(SPACES, text)
    windows = Counter(tuple(w[i : i + 3]) for i in range(len(w) - 2))
    repeated = {i + k for i in range(len(w) - 2) if windows[tuple(w[i : i + 3])] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(SPACES, x)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    failed = len(w) < 50 or 100 * len(repeated) > 50 * len(w)
    return len(w), sum(map(len, w)), symbols, len(lines) - len(set(lines)), len(repeated), failed


ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def secrets(text):
    text, spans = text or "", []
    for rank, (kind, pattern, group, least) in enumerate(
        [("assign", ASSIGN, 2, 6), ("access", r"AKIA[A-Z0-9]+", 0, 20), ("hex", r"[0-9a-f]+", 0, 24)]
    ):
        spans += [(m.start(), rank, kind, m.end()) for m in re.finditer(pattern, text, re.ASCII) if len(m[group]) >= least]
    joined = ",".join(f"{kind}:{a}:{b}" for a, _, kind, b in sorted(spans))
    counts = Counter(kind for _, _, kind, _ in spans)
    return counts["assign"], counts["access"], counts["hex"], hashlib.sha256(joined.encode()).hexdigest()


def divergence(documents, least=10, top=10):
    """Rows (lang, source, part, item, value, rank) of the source audit, from plain counts."""
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in documents:
        terms = words(text, r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    found = []
    for lang, spread in docs.items():
        kept = [t for t, n in spread.items() if n >= least]
        sources = {s: c for (l, s), c in counts.items() if l == lang}
        whole = Counter()
        for c in sources.values():
            whole.update(c)

        def shares(c):
            size = sum(c[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 1_000_000_000 * (c[t] + 2) // size for t in kept}

        price = lambda p, q: (p - q) ** 2 // (p + q)
        known, base = {s: shares(c) for s, c in sources.items()}, shares(whole)
        for source, p in known.items():
            pairs = [(o, sum(price(p[t], q[t]) for t in kept)) for o, q in known.items() if o != source]
            terms = [(t, price(p[t], base[t])) for t in kept if sources[source][t] and p[t] > base[t]]
            for part, rows in (("pair", pairs), ("term", terms)):
                rows.sort(key=lambda r: (-r[1], r[0].encode()))
                found += [(lang, source, part, *r, i) for i, r in enumerate(rows, 1) if part == "pair" or i <= top]
    return found


def repaired(rows):
    """Least (cost, audit) and repaired lines for turns (role, text, fault), by trying edits in order of cost."""
    heap, seen = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, initials, lines = heapq.heappop(heap)
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, lines
        if (i, initials) in seen or not re.fullmatch("s?(ua)*u?", initials):
            continue
        seen.add((i, initials))
        add = lambda price, edit, used, role, text: heapq.heappush(
            heap, (cost + price, audit + edit, i + used, initials + (role[:1] or "-"), (*lines, f"{role}:{text}"))
        )
        for role in ("user", "assistant"):
            add(5, "I", 0, role, "")
        if i < len(rows):
            role, text, fault = rows[i]
            heapq.heappush(heap, (cost + 2, audit + "D", i + 1, initials, lines))
            if fault in ("", "truncated"):
                more = 5 * (fault == "truncated")
                add(more, "K", 1, role, text)
                for new in ("user", "assistant"):
                    add(more + 1, "R", 1, new, text)


def conversation(turns):
    """(gaps, blank, duplicate, truncated, illegal, cost, audit, digest) of turns (turn, role, text)."""
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1].encode(), t[2].encode()))
    rows, seen = [], set()
    for _, role, text in turns:
        filled = re.findall(r"[^\x20\x09-\x0D]", text)
        fault = "blank" if not filled else "duplicate" if (role, text) in seen else "" if filled[-1] in ".!?" else "truncated"
        seen.add((role, text))
        rows.append((role, text, fault))
    numbers = {t for t, _, _ in turns if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    cost, audit, lines = repaired(rows)
    faults = Counter(f for _, _, f in rows)
    digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
    return gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost, audit, digest
