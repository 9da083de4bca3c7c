"""Language model, fill-in-middle and spelling variants against plain versions.  All texts are made up for the tests."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickerlens.llm import fill_middle, kneser_ney, spelling

ODD = [
    None, "", "  ", "one", "One two\tthree\nfour", "a  b   c", "x <P> y", "l'été, Été!", "龘é 😀x\x00 ½ ﬁ", "<S>",
    "word.,! " * 50, "a" * 3000, "1234 567", "ab" * 9 + "\n",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, "left", k % 3) for k, t in enumerate(ODD * 20)]
    return spark.createDataFrame(rows, "doc_id long, text string, output string, n int").repartition(3).cache()


def test_matrix_ranks_equal_counts():
    kinds = np.random.default_rng(0).integers(0, 4, 1000).astype(np.uint8)
    matrix = fill_middle.WaveletMatrix(kinds)
    ends = np.array([0, 1, 7, 8, 9, 500, 999, 1000])
    for kind in range(4):
        assert matrix.rank(kind, ends).tolist() == [int((kinds[:end] == kind).sum()) for end in ends]


def test_texts_are_cut_between_units_and_can_be_restored(docs):
    made = fill_middle.rearrange(docs)
    found = made.select("*", fill_middle.restored(F.col("output"), F.col("form")).alias("back")).collect()
    assert len(found) == len(ODD) * 20
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    for r in found:
        text = ODD[r.doc_id % len(ODD)] or ""
        assert r.back == text and r.n == len(re.findall("[A-Za-z]+|[^A-Za-z]", text))
        if r.form == "plain":
            assert r.output == text and r.prefix_chars is None
            continue
        assert "<P>" not in text and text
        for cut in (r.prefix_chars, r.prefix_chars + r.middle_chars):
            assert not re.fullmatch("[A-Za-z]{2}", text[max(cut - 1, 0) : cut + 1])
        prefix, middle = text[: r.prefix_chars], text[r.prefix_chars : r.prefix_chars + r.middle_chars]
        suffix = text[r.prefix_chars + r.middle_chars :]
        parts = {"psm": f"<P>{prefix}<S>{suffix}<M>{middle}", "spm": f"<S>{suffix}<P>{prefix}<M>{middle}"}
        assert r.output == parts[r.form]
    assert fill_middle.rearrange(docs.limit(0)).count() == 0


def plain_model(texts, order):
    """Probability of a word after others, by the textbook recursion over dictionaries."""
    tables = [Counter() for _ in range(order + 1)]
    for text in texts:
        seq = ["<s>"] * (order - 1) + text + ["</s>"]
        tables[order].update(tuple(seq[k - order + 1 : k + 1]) for k in range(order - 1, len(seq)))
    for k in range(order - 1, 0, -1):
        tables[k] = Counter(gram[1:] for gram in tables[k + 1])
    words = {g[0] for g in tables[1]}

    def probability(gram):
        if not gram:
            return 1 / (len(words) + 1)
        table = tables[len(gram)]
        off = kneser_ney.discounts(np.array([sum(c == k for c in table.values()) for k in (1, 2, 3, 4)]))
        after = [c for g, c in table.items() if g[:-1] == gram[:-1]]
        lower = probability(gram[1:])
        if not after:
            return lower
        count = table[gram]
        return (count - off[min(count, 3)] + sum(off[min(c, 3)] for c in after) * lower) / sum(after)

    return words, probability


@pytest.mark.parametrize("order", [1, 2, 3])
def test_model_equals_plain_recursion(spark, order, monkeypatch):
    monkeypatch.setattr(kneser_ney, "PORTION", 300)
    monkeypatch.setattr(kneser_ney, "SHARD", 200)
    rng = np.random.default_rng(3)
    texts = [" ".join(f"w{int(k)}" for k in rng.zipf(1.4, rng.integers(1, 20)) if k < 30) for _ in range(80)]
    texts += [None, "", "W1 w2  w1", "new w1 w2"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found, tokens = kneser_ney.score(rows, F.col("doc_id") % 7 != 2, order)
    split = [(t or "").lower().split() for t in texts]
    words, probability = plain_model([t for k, t in enumerate(split) if k % 7 != 2], order)
    assert tokens == sum(len(t) + 1 for k, t in enumerate(split) if k % 7 != 2)
    got = found.collect()
    assert len(got) == len(texts)
    for r in got:
        seq = ["<s>"] * (order - 1) + split[r.doc_id] + ["</s>"]
        grams = [tuple(seq[k - order + 1 : k + 1]) for k in range(order - 1, len(seq))]
        assert r.learned == (r.doc_id % 7 != 2) and r.n_tokens == len(grams)
        assert r.n_known == sum(g[-1] in words for g in grams)
        assert r.score == pytest.approx(sum(np.log10(probability(g)) for g in grams))
    shares = [probability((*grams[0][:-1], w)) for w in [*words, "unknown"]]
    assert sum(shares) == pytest.approx(1)


def test_model_without_learning_texts_or_rows(docs):
    found, tokens = kneser_ney.score(docs, F.lit(False))
    assert tokens == 0 and found.where("score <> 0 or n_known > 0").isEmpty()
    assert kneser_ney.score(docs.limit(0), F.lit(True))[0].isEmpty()


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(short) + 1 == len(long) and any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def test_variants_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(spelling, "FREQUENT", 3)
    rng = np.random.default_rng(4)
    counts = {"aaaaaaa": 5, "aaaaaaaa": 50, "aaaaaaaaa": 500, "überall": 3, "überalt": 3}
    for _ in range(60):
        word = "".join(rng.choice(list("abcdé"), rng.integers(7, 12)))
        counts[word] = int(rng.integers(2, 5000))
        for _ in range(6):
            k, letter = int(rng.integers(0, len(word))), str(rng.choice(list("abz")))
            for other in (word[:k] + word[k + 1 :], word[:k] + letter + word[k:], word[:k] + letter + word[k + 1 :]):
                if len(other) >= 7:
                    counts.setdefault(other, int(rng.integers(2, 5000)))
    found = {r.word: r for r in spelling.variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()}
    assert found.keys() == counts.keys()
    forms = {}
    for word, n in counts.items():
        close = [w for w in counts if near(word, w)]
        best = min(close, key=lambda w: (-counts[w], w), default=None)
        if best and counts[best] >= 10 * n:
            forms[word] = best
        assert (found[word].n_near, found[word].form) == (len(close), forms.get(word))
        assert found[word].form_n == (counts[best] if word in forms else None)
    for word in counts:
        root = word
        while root in forms:
            root = forms[root]
        assert found[word].root == root
    assert found["aaaaaaa"].root == "aaaaaaaaa"


def test_long_runs_of_letters_are_counted(spark):
    texts = [("Überall überall ÜBERALL", ), ("abcdefg ABCDEFG2abcdefgh", ), (None, ), ("abcdefgh", )]
    docs = spark.createDataFrame([(k, *t) for k, t in enumerate(texts)], "doc_id long, text string")
    found = {r.word: r.n for r in spelling.word_counts(spelling.runs(docs)).collect()}
    # Only A-Z are lower-cased, so "Überall" and "überall" occur once each, and "ÜBERALL" counts with the first.
    assert found == {"Überall": 2, "abcdefg": 2, "abcdefgh": 2}
    assert spelling.variants(spelling.word_counts(spelling.runs(docs.limit(0)))).isEmpty()
