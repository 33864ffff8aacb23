"""Spelling variants against a comparison of all words, on made-up texts."""

import random
import re
from collections import Counter

from clickwatch.llm.spelling import LEAD, spelling_variants


def _edits(a, b):
    """Whether one inserted, deleted or replaced character turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)):] == b[i + 1:]


def _expected(texts):
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    words = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    near = {w: [v for v in words if _edits(w, v)] for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= LEAD * words[w] else None
    found = set()
    for w in words:
        root = w
        while form[root]:
            root = form[root]
        found.add((w, form[w], root, words[w], len(near[w]), words.get(form[w])))
    return found


def test_variants_equal_brute_force(spark):
    rng = random.Random(3)
    letters = "abcdéÀß"
    base = ["".join(rng.choices(letters, k=rng.randint(7, 13))) for _ in range(40)] + ["abababab", "aaaaaaa", "a" * 3000]
    words = []
    for word in base:
        words += [word] * rng.choice((2, 30, 400))
        for _ in range(12):
            i, c = rng.randrange(len(word)), rng.choice(letters)
            variant = rng.choice((word[:i] + word[i + 1:], word[:i] + c + word[i:], word[:i] + c + word[i + 1:], word + c))
            words += [variant] * rng.choice((1, 2, 3, 30))
            words += [variant[:-1] + "x"] * 2
    rng.shuffle(words)
    texts = [" 1,".join(words[i:i + 50]) for i in range(0, len(words), 50)] + [None, "", "Short Words", "SEVENTH seventh"]
    rows = spark.createDataFrame([(t, "clash") for t in texts], "text string, word string").repartition(3)
    assert {tuple(r) for r in spelling_variants(rows).collect()} == _expected(texts)


def test_texts_without_words_have_no_variants(spark):
    assert spelling_variants(spark.createDataFrame([(None,), ("",)], "text string")).collect() == []
