"""Spelling variants against a plain comparison of all words."""

import random
from collections import Counter

import numpy as np

from taxilake.llm import spelling
from taxilake.llm.acceptor import Acceptor


def one_edit(a, b):
    """Whether one inserted, deleted or replaced symbol turns ``a`` into ``b``."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    a, b = sorted((a, b), key=len)
    k = next((k for k in range(len(a)) if a[k] != b[k]), len(a))
    return a[k + 1 :] == b[k + 1 :] if len(a) == len(b) else a[k:] == b[k + 1 :]


def test_composition_finds_every_pair_within_its_group():
    choose = random.Random(1)
    for _ in range(60):
        words = list({(choose.randrange(2), *(choose.randrange(3) for _ in range(choose.randrange(6)))) for _ in range(40)})
        acceptor = Acceptor(np.array([x for w in words for x in w], np.int64), np.array([len(w) for w in words]))
        ranked = [words[k] for k in np.argsort(acceptor.rank)]
        assert ranked == sorted(words)
        for length in range(6):
            found = {frozenset((ranked[i], ranked[j])) for one, other in acceptor.near_pairs(length, at_once=7) for i, j in zip(one, other, strict=True)}
            assert found == {frozenset((a, b)) for a in words for b in words if a[0] == b[0] and one_edit(a, b) and min(len(a), len(b)) == length + 1}


def made_up_words():
    """Random words of few letters, so that many are near each other, with some very long ones."""
    choose = random.Random(2)
    some = lambda letters, n: "".join(choose.choices(letters, k=n))
    words = {some("abé", choose.randint(5, 9)) for _ in range(400)} | {"same" * 3 + some("ab", 4) for _ in range(12)}
    long = some("abc", 150)
    return sorted(words | {long, long[:70] + "z" + long[70:], long[:-1]})


def test_words_equal_a_plain_comparison(spark):
    choose, words = random.Random(3), made_up_words()
    counts = {w: choose.choice([3, 5, 6, 25, 30, 150, 800]) for w in words}
    tokens = [w.upper().replace("É", "é") if k % 3 else w for w, n in counts.items() for k in range(n)]
    choose.shuffle(tokens)
    rows = [(" 1".join(tokens[k::50]), 1) for k in range(50)] + [(None, 1), ("", 1), ("ÀÀÀÀÀÀ àààààà " * 5, 1)]
    counts = {w: n for w, n in counts.items() if n >= 5 and len(w) >= 6} | {"À" * 6: 5, "à" * 6: 5}
    near = {w: [v for v in counts if one_edit(v, w)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v)) for w in counts if near[w]}
    form = {w: v for w, v in best.items() if counts[v] >= 5 * counts[w]}
    docs = spark.createDataFrame(rows, "text string, word int")
    got = {r.word: r for r in spelling.variant_groups(docs).collect()}
    assert Counter({w: r.n for w, r in got.items()}) == counts
    for word, r in got.items():
        root = word
        while root in form:
            root = form[root]
        assert (r.n_near, r.form, r.form_n, r.root) == (len(near[word]), form.get(word), counts.get(form.get(word)), root)
    # Parts that hold too many words are divided, which changes no result.
    vocabulary = spark.createDataFrame(list(counts.items()), "word string, n long").cache()
    pairs = {(r.word, r.near) for r in spelling.near_words(vocabulary, part_size=12).collect()}
    assert pairs == {(w, v) for w in counts for v in near[w]}


def test_no_words(spark):
    assert spelling.variant_groups(spark.createDataFrame([(None,), ("a b",)], "text string")).count() == 0
