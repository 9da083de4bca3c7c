"""Text operators against plain versions.  All texts are made up for the tests."""

import os
import re
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tickerlens.llm import components, jaccard, language_id, mixing, quality, staging, token_counts, token_file, tokens, transducer

ODD = [
    None, "", "  ", "one", "One two\tthree\nfour", "a  b   c", "x<|endoftext|>y <|ENDOFTEXT|>", "l'été, Été! it'S z.'",
    "龘é 😀x\x00 ½ ﬁ", "\x0bv\x0cf\x1c!", "word.,! " * 50, "a" * 3000, "Dé dé dé, DÉ.",
]


def tokenizer(name):
    return Path(os.environ["TOKENIZER_DIR"], name).read_bytes()


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, "left") for k, t in enumerate(ODD)]
    return spark.createDataFrame(rows, "doc_id long, text string, pieces string").repartition(3).cache()


def test_ids_equal_the_librarys():
    model = Tokenizer.from_str(tokenizer("word_bpe_49k.json").decode())
    ids, starts = tokens.encode(model, pa.array(ODD, pa.string()))
    for k, text in enumerate(ODD):
        assert ids[starts[k] : starts[k + 1]].tolist() == model.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("n", [0, 1, 511, 512, 513, 3000])
@pytest.mark.parametrize("high", [1, 2, 70_000, 2**32])
def test_packed_ids_round_trip(n, high):
    ids = np.random.default_rng(n).integers(0, high, n).astype(np.uint32)
    ids[: n // 100] = 2**32 - 1
    data, index = token_file.pack(ids)
    assert (token_file.unpack(data, index, n) == ids).all()


def test_token_file_places_and_checksums(spark, docs, scratch):
    definition = tokenizer("word_bpe_49k.json").decode()
    token_file.write(docs, definition, 2, f"{scratch}/tokens")
    found = token_file.documents(token_file.read(spark, f"{scratch}/tokens")).orderBy("doc_id").collect()
    model, start = Tokenizer.from_str(definition), 0
    for row, text in zip(found, ODD, strict=True):
        ids = [*model.encode(text or "", add_special_tokens=False).ids, 2]
        assert tuple(row)[1:] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_length_histogram_answers_every_limit(spark):
    lengths = [0, 3, 3, 5000, 9000, 9000]
    table = spark.createDataFrame([(n,) for n in lengths], "n_tokens long")
    for r in token_counts.length_histogram(table).collect():
        assert r.docs_from == sum(n >= r.n_tokens for n in lengths)
        assert r.tokens_from == sum(n for n in lengths if n >= r.n_tokens)
        assert r.tokens_cut == sum(min(n, r.n_tokens) for n in lengths)
        assert r.quantile == pytest.approx(sum(n <= r.n_tokens for n in lengths) / len(lengths))
    assert token_counts.length_histogram(table.limit(0)).count() == 0


def test_pieces_equal_the_librarys_and_decode(docs):
    content = tokenizer("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_proto=content)
    model = transducer.compile_model(content)
    for row in transducer.decode(transducer.encode(docs, model), model).collect():
        assert row.pieces == library.encode(ODD[row.doc_id] or "")
        assert row.decoded == (ODD[row.doc_id] or "")


def test_forward_sum_equals_all_segmentations():
    pieces = ["▁", "a", "b", "ab", "▁a", "ba", "▁ab"]
    share = np.random.default_rng(0).dirichlet(np.ones(len(pieces)), 2).T
    model = language_id.LanguageModel(["x", "y"], pieces, np.log(share))

    def total(rest):
        if not rest:
            return np.ones(2)
        return sum((share[k] * total(rest[len(p) :]) for k, p in enumerate(pieces) if rest.startswith(p)), np.zeros(2))

    words = ["a", "ab", "abab", "bba"]
    found = language_id.Scorer(model).words(pa.array(words))
    assert np.allclose(found, [np.log(total("▁" + w)) for w in words])


def test_long_runs_of_letters_keep_scores_finite(spark):
    # Counts as of a very large corpus, so that an unseen piece is very rare.
    pieces = ["▁", *"abcxyz", "ab", "▁ab", "xy", "人", "山"]
    counts = np.full((len(pieces), 2), 0.1)
    counts[[1, 2, 3, 7, 8], 0] = counts[[4, 5, 6, 9], 1] = counts[[10, 11], 1] = 1e9
    model = language_id.LanguageModel(["abc", "xyz"], pieces, np.log(counts / counts.sum(axis=0)))
    texts = ["人山" * 500, "ab abc", "xyz xy", "ab" * 700 + "c", "abc", "龘" * 90 + "xyz", "xy"]
    asked = spark.createDataFrame(list(enumerate(texts)), "id long, text string").coalesce(1)
    found = sorted(language_id.predict(asked, model).collect())
    assert [r.lang_pred for r in found] == ["xyz", "abc", "xyz", "abc", "abc", "xyz", "xyz"]
    assert all(r.score > 0.99 for r in found)


def test_languages_are_told_apart(spark, docs):
    known = [(f"the cat and the dog {k}", "en") for k in range(9)] + [(f"der hund und die katze {k}", "de") for k in range(9)]
    labelled = spark.createDataFrame([*known, (None, "en"), ("und", None)], "text string, lang string")
    model = language_id.train(labelled, tokenizer("piece_bpe_32k.model"))
    asked = spark.createDataFrame([("the dog",), ("die katze",), (None,), ("12 !",)], "text string")
    assert [r.lang_pred for r in language_id.predict(asked, model).collect()] == ["en", "de", "und", "und"]
    none = language_id.train(labelled.limit(0), tokenizer("piece_bpe_32k.model"))
    assert {r.lang_pred for r in language_id.predict(docs, none).collect()} == {"und"}


def test_tables_of_many_rows_are_not_sent_through_the_driver(spark, monkeypatch):
    monkeypatch.setattr(staging, "BROADCAST_ROWS", 50)
    wide = staging.staged(spark.range(200).selectExpr("id", "id % 7 as x"), "wide")
    for rows, sent in ((50, True), (51, False)):
        narrow = staging.staged(spark.range(rows).selectExpr("id", "id as y"), "narrow")
        joined = staging.attach(wide, narrow, ["id"])
        assert ("BroadcastHashJoin" in joined._jdf.queryExecution().executedPlan().toString()) == sent
        assert joined.count() == rows
    # A chain of links: every node belongs to the smallest.
    plans = []

    def watched(df, name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return staging.staged(df, name)

    monkeypatch.setattr(components, "staged", watched)
    links = spark.range(100).selectExpr("id as a", "id + 1 as b")
    found = components.connected_components(links).collect()
    assert {r.node: r.component for r in found} == dict.fromkeys(range(101), 0)
    assert "SortMergeJoin" in plans[1]


def test_similar_documents_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    vocabulary = [f"w{k}" for k in range(400)]
    texts = list(ODD)
    for _ in range(12):
        base = list(rng.choice(vocabulary, rng.integers(20, 200)))
        for _ in range(8):
            copy = list(base)
            for at in rng.integers(0, len(copy), rng.integers(0, 6)):
                copy[at] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    found = jaccard.similar_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(lower))
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(texts)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    assert sorted(map(tuple, found.collect())) == [(k, len(s), root[k]) for k, s in enumerate(sets)]


def test_mix_meets_targets_of_overlapping_sources(spark):
    rng = np.random.default_rng(1)
    kinds = [["a"], ["b"], ["a", "b"], [None], None]
    rows = [(k, int(rng.integers(0, 300)), kinds[k % 5]) for k in range(600)] + [(600, None, ["a"])]
    docs = spark.createDataFrame(rows, "doc_id long, size long, sources array<string>")
    chosen, sizes, quotas = mixing.mix(docs, [1, 2, 3])
    got = chosen.collect()
    assert sorted(got) == sorted(mixing.mix(docs, [1, 2, 3])[0].collect())
    assert len(got) == len(rows) and max(r.copies for r in got) <= 3
    assert sum(r["size"] * r.copies for r in got) == pytest.approx(sum(quotas.values()), rel=0.01)
    assert mixing.mix(docs.limit(0), [1])[0].count() == 0


@pytest.mark.parametrize("seed", [0, 1, 2])
def test_mix_meets_targets_beside_a_very_long_document(spark, seed):
    rows = [(0, 1_000_000, ["a"])] + [(k, 300, ["a"]) for k in range(1, 2001)] + [(k, 400, ["b"]) for k in range(2001, 4001)]
    chosen, _, quotas = mixing.mix(spark.createDataFrame(rows, "doc_id long, size long, sources array<string>"), [1, 1], seed)
    got = chosen.collect()
    assert len(got) == len(rows) and max(r.copies for r in got) <= 3 and quotas == {"a": 1_200_000, "b": 1_200_000}
    for source in quotas:
        assert sum(r["size"] * r.copies for r in got if r.sources == [source]) == pytest.approx(1_200_000, abs=400)


def _cost(patterns, taken):
    """Repetition cost of the words taken, each pass over a pattern dearer than the one before."""
    cost = 0
    for p, n in patterns.items():
        for k, price in enumerate(mixing.PASS_COSTS):
            cost += price * min(max(taken[p] - k * n, 0), n)
    return cost


def test_flow_costs_least_among_all_splits():
    patterns = {("a",): 2, ("a", "b"): 3, ("b",): 1, ("c",): 4}
    quotas = {"a": 7, "b": 6, "c": 9}
    found = mixing.flow(patterns, quotas)
    assert {s: sum(to.get(s, 0) for to in found.values()) for s in quotas} == quotas
    # What a and b take of the pattern they share settles the rest.
    options = []
    for a in range(8):
        for b in range(7):
            taken = {("a",): 7 - a, ("a", "b"): a + b, ("b",): 6 - b, ("c",): 9}
            if all(taken[p] <= 3 * n for p, n in patterns.items()):
                options.append(_cost(patterns, taken))
    assert _cost(patterns, {p: sum(to.values()) for p, to in found.items()}) == min(options)


def test_sources_without_shared_documents_are_solved_apart():
    n = 20_000
    found = mixing.flow({(f"s{k}",): 10 for k in range(n)}, {f"s{k}": k % 31 for k in range(n)})
    assert all(found[f"s{k}",].get(f"s{k}", 0) == k % 31 for k in range(n))


def test_targets_stop_at_three_times_the_size():
    assert mixing.targets({"a": 100, None: 10, "b": 10}, [1, 2, 3]) == {"a": 60.0, "b": 30.0, None: 30.0}


def test_quality_finds_telling_words_and_shrinks_sites(spark):
    rng = np.random.default_rng(2)
    words = [f"{a}{b}" for a in "bcdfg" for b in "aeiou"]
    rows = []
    for k in range(600):
        text = list(rng.choice(words, 40))
        if k % 5 == 0:
            text[3] = "rubbish"
        rows.append((k, " ".join(text), f"site{k % 7}", "en", "left"))
    docs = spark.createDataFrame([*rows, (600, None, None, None, "left")], "doc_id long, text string, source string, lang string, quality string")
    labels = spark.createDataFrame([(k, 1, int(k % 5 == 0)) for k in range(300)] + [(1, None, None)], "doc_id long, quality int, toxic int")
    found = {r.doc_id: r.quality for r in quality.judge(docs, labels).collect()}
    assert len(found) == 601
    assert all((found[k] < 0.5) == (k % 5 == 0) for k in range(600))
    assert len({r.quality for r in quality.judge(docs, labels.limit(0)).collect()}) == 1
