"""Plain-Python versions of what the text-corpus operators compute."""

import math
import re
from collections import defaultdict
from functools import lru_cache

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def ascii_lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def near_classes(rows):
    """(id, shingles, smallest id linked) with all pairs that share a shingle compared."""
    sets = []
    for _, text in rows:
        words = WORDS.findall(ascii_lower(text or ""))
        sets.append({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    parent = list(range(len(rows)))

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    holders = defaultdict(list)
    for i, s in enumerate(sets):
        for gram in s:
            holders[gram].append(i)
    for group in holders.values():
        for x in group:
            for y in group:
                if x < y and 100 * len(sets[x] & sets[y]) >= 75 * len(sets[x] | sets[y]):
                    parent[find(x)] = find(y)
    least = {}
    for i, (key, _) in enumerate(rows):
        least[find(i)] = min(least.get(find(i), key), key)
    return sorted((key, len(sets[i]), least[find(i)]) for i, (key, _) in enumerate(rows))


def without_passages(rows, length, keep_first):
    """(id, bytes, removed, spans, kept) by listing every string of that length."""
    order = sorted(range(len(rows)), key=lambda i: (rows[i][0] is not None, rows[i][0] or 0))
    data = [(text or "").encode() for _, text in rows]
    places = defaultdict(list)
    for i in order:
        for p in range(len(data[i]) - length + 1):
            places[data[i][p:p + length]].append((i, p))
    gone = [bytearray(len(b)) for b in data]
    for found in places.values():
        for i, p in found[1:] if keep_first else found if len(found) > 1 else []:
            gone[i][p:p + length] = b"\x01" * length
    return sorted((str(rows[i][0]), len(b), sum(m), sum(m[k] and not (k and m[k - 1]) for k in range(len(m))),
                   bytes(c for c, x in zip(b, m, strict=True) if not x))
                  for i, (b, m) in enumerate(zip(data, gone, strict=True)))


def without_lines(rows, window):
    seen, out = set(), []
    for key, text in rows:
        lines = (text or "").split("\n")
        some = [i for i, line in enumerate(lines) if line.strip()]
        gone = set()
        for n in range(1, window + 1):
            for k in range(len(some) - n + 1):
                run = tuple(lines[i].strip() for i in some[k:k + n])
                if n < window and len(" ".join(run).split()) <= 50:
                    continue
                if run in seen:
                    gone.update(some[k:k + n])
                seen.add(run)
        rest = None if text is None else "\n".join(x for i, x in enumerate(lines) if i not in gone)
        out.append((key, rest, len(gone)))
    return out


def repeated_words(words):
    places = defaultdict(list)
    for i in range(len(words) - 2):
        places[tuple(words[i:i + 3])].append(i)
    return len({i + k for found in places.values() if len(found) > 1 for i in found for k in range(3)})


def context_tree_scores(rows, held_out, depth):
    """log10 of each text's probability, from trees of contexts walked node by node."""
    spelled = [b"".join(w + b" " for w in (t or "").encode().lower().split()) + b"\n" for _, t in rows]

    def choices(text):
        for i, byte in enumerate(text):
            context = (bytes(depth) + b" " + text[:i])[::-1][:depth]
            for bit in range(8):
                yield 1 << bit | byte >> (8 - bit), context, byte >> (7 - bit) & 1

    seen = defaultdict(lambda: [0, 0])
    longer = defaultdict(set)
    for (key, _), text in zip(rows, spelled, strict=True):
        for node, context, one in [] if held_out(key) else choices(text):
            for d in range(depth + 1):
                seen[node, context[:d]][one] += 1
                if d < depth:
                    longer[node, context[:d]].add(context[:d + 1])

    def own(counts):
        zeros, ones = counts
        return (math.lgamma(zeros + .5) + math.lgamma(ones + .5) - math.lgamma(zeros + ones + 1)
                - math.log(math.pi))

    @lru_cache(maxsize=None)
    def below(node, context):
        return sum(weighted(node, c) for c in longer[node, context])

    @lru_cache(maxsize=None)
    def weighted(node, context):
        estimate = own(seen[node, context])
        if len(context) == depth:
            return estimate
        other = below(node, context)
        top = max(estimate, other)
        return top + math.log((math.exp(estimate - top) + math.exp(other - top)) / 2)

    def chance(node, context, d=0):
        zeros, ones = seen[node, context[:d]]
        mine = (ones + .5) / (zeros + ones + 1)
        if d == depth or not sum(seen[node, context[:d + 1]]):
            return mine
        share = 1 / (1 + math.exp(min(700, below(node, context[:d]) - own((zeros, ones)))))
        return share * mine + (1 - share) * chance(node, context, d + 1)

    return [sum(math.log10(p if one else 1 - p) for p, one in ((chance(n, c), one) for n, c, one in choices(text)))
            for text in spelled]
