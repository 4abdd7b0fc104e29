"""Plain single-machine versions of the corpus operators, written from their
definitions, for comparison on small inputs."""

import hashlib
import itertools
import math
import re
from collections import Counter
from functools import cache

import sentencepiece
import tokenizers

SPACED = re.compile("[^\x20\x09-\x0d]+")
ALPHANUMERIC = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def sha(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def similar_groups(rows):
    """{doc_id: (set size, component)} by comparing all pairs."""
    sets = {}
    for i, text in rows:
        w = SPACED.findall(lower(text))
        sets[i] = {tuple(w[k:k + 3]) for k in range(max(1, len(w) - 2))} if w else set()
    root = {i: i for i in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[n + 1:]:
            x, y = sets[a], sets[b]
            if x and y and 9 * len(x) <= 10 * len(y) and 9 * len(y) <= 10 * len(x):
                both = len(x & y)
                if 100 * both >= 90 * (len(x) + len(y) - both):
                    p, q = sorted((find(a), find(b)))
                    root[q] = p
    return {i: (len(sets[i]), find(i)) for i in ids}


def measures(text):
    text = text or ""
    w = SPACED.findall(text)
    lines = [x for x in text.split("\n") if SPACED.search(x)]
    windows = [tuple(w[k:k + 3]) for k in range(len(w) - 2)]
    times = Counter(windows)
    hit = {k + j for k, x in enumerate(windows) if times[x] > 1 for j in range(3)}
    failed = len(w) < 50 or 100 * len(hit) > 50 * len(w)
    return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(hit), failed)


def contamination(text, items, window=10):
    """Words, words hit, and the items found."""
    w = ALPHANUMERIC.findall(lower(text))
    hit, found = set(), set()
    for item, item_text in items:
        v = ALPHANUMERIC.findall(lower(item_text))
        size = min(window, len(v))
        for window_words in {tuple(v[k:k + size]) for k in range(len(v) - size + 1)} if size else ():
            for k in range(len(w) - size + 1):
                if tuple(w[k:k + size]) == window_words:
                    hit |= set(range(k, k + size))
                    found.add(str(item))
    return len(w), len(hit), sorted(found)


def secret_spans(text):
    """(kind, start, end) of the three base kinds in order."""
    text, out = text or "", []
    assign = r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    for rank, (kind, pattern, group, least) in enumerate((
            ("assign", assign, 2, 6), ("access", "AKIA[A-Z0-9]+", 0, 20), ("hex", "[0-9a-f]+", 0, 24))):
        out += [(m.start(), rank, kind, m.end()) for m in re.finditer(pattern, text) if len(m[group]) >= least]
    return [(kind, a, b) for a, _, kind, b in sorted(out)]


def repeats(rows, length, split):
    """{doc_id: (symbols, covered flags)}: symbols inside a run of ``length``
    that also starts in a document with a smaller id."""
    first, docs = {}, {}
    for i, text in sorted(rows):
        s = docs[i] = split(text or "")
        for k in range(len(s) - length + 1):
            first.setdefault(tuple(s[k:k + length]), i)
    out = {}
    for i, s in docs.items():
        gone = [False] * len(s)
        for k in range(len(s) - length + 1):
            if first[tuple(s[k:k + length])] < i:
                gone[k:k + length] = [True] * length
        out[i] = (s, gone)
    return out


def unigram_score(text, counts):
    """Tokens, known tokens and log10 probability under smoothed word counts."""
    total, kinds = sum(counts.values()), len(counts)
    words = [*SPACED.findall(lower(text)), None]
    score = sum(math.log10((counts.get(w, 0) + 0.1) / (total + 0.1 * (kinds + 1))) for w in words)
    return len(words), sum(w in counts for w in words), score


def periodic_runs(words, min_length, min_exponent):
    """Runs as (start, length, period), and the words kept after collapsing."""
    runs, n = [], len(words)
    for period in range(1, n // min_exponent + 1):
        i = 0
        while i + period < n:
            j = i
            while j + period < n and words[j] == words[j + period]:
                j += 1
            length = j + period - i
            if j > i and length >= max(min_length, min_exponent * period) and not any(
                    (i, length) == run[:2] for run in runs):
                runs.append((i, length, period))
            i = j + 1
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return sorted(runs, key=lambda r: (r[0], r[2])), [w for i, w in enumerate(words) if i not in dropped]


@cache
def _tokenizers(byte_file, piece_file):
    a_lib = tokenizers.Tokenizer.from_file(byte_file)
    a_lib.encode_special_tokens = True
    size_a = {i: len(s) for s, i in a_lib.get_vocab().items()}  # one character stands for one byte
    return a_lib, size_a, sentencepiece.SentencePieceProcessor(model_file=piece_file)


def align_tokens(text, byte_file, piece_file):
    """Ids of both tokenizer libraries, and the groups between shared ends."""
    a_lib, size_a, b_lib = _tokenizers(byte_file, piece_file)
    if not text or "▁" in text:
        return [], [], []
    a, b = a_lib.encode(" " + text, add_special_tokens=False).ids, b_lib.encode(text)
    size_b = [1 if b_lib.is_byte(i) else len(b_lib.id_to_piece(i).replace("▁", " ").encode()) for i in b]
    ends_a = list(itertools.accumulate(size_a[i] for i in a))
    ends_b = list(itertools.accumulate(size_b))
    groups, i, j = [], 0, 0
    for end in sorted(set(ends_a) & set(ends_b)):
        m, n = ends_a.index(end, i) + 1, ends_b.index(end, j) + 1
        groups.append((a[i:m], b[j:n]))
        i, j = m, n
    return a, b, groups
