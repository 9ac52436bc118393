"""Spelling variants against a comparison of all pairs of words."""

import random
import re
from collections import Counter

import pytest
from paystream.llm.spelling import cheapest_apart, spelling_variants


def _is_near(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    a, b = sorted((a, b), key=len)
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)) :] == b[same + 1 :]


def _expected(texts):
    words = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall(r"[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in words.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in words if _is_near(w, v)] for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        if best and words[best] >= 5 * words[w]:
            form[w] = best

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items()}


def test_equals_all_pairs(spark):
    draw = random.Random(2)
    texts = [None, "", "12 - !"]
    for _ in range(150):
        word = "".join(draw.choices("abÄéÿo", k=draw.randint(5, 9)))
        for scale in (125, 25, 5):  # a chain of rarer and rarer variants
            texts.append(f"{word.replace('a', 'A') if scale == 5 else word}, " * draw.choice((scale, scale, scale - 1)))
            letters = list(word)
            place = draw.randrange(len(word))
            letters[place : place + draw.randint(0, 1)] = draw.choice(["", "a", "x", "À"])
            word = "".join(letters)
    docs = spark.createDataFrame([(t, "clash", 1) for t in texts], "text string, word string, n int")
    want = _expected(texts)
    got = {tuple(r) for r in spelling_variants(docs).collect()}
    assert got == want and max(r[4] for r in want) > 2 and any(r[1] and r[1] != r[2] for r in want)
    assert spelling_variants(docs.limit(0)).count() == 0


@pytest.mark.parametrize("places, costs, best", [([0, 1, 2], [5, 1, 5], [0, 2]), ([0, 3, 4, 7], [2, 9, 1, 2], [0, 2]), ([1, 2, 3, 4], [1, 1, 1, 0], [0, 3])])
def test_pivots_do_not_overlap(places, costs, best):
    assert cheapest_apart(places, costs) == best
