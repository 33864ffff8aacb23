"""The corpus operators against brute force, on small made-up rows with odd cases among them."""

import hashlib
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickwatch.llm import (exact_copies, fingerprints, language, language_model, licenses, mixing, near_copies,
                            page_text, segmentation, toxicity)
from clickwatch.llm.elias_fano import EliasFano
from clickwatch.llm.text import WORDS, lower_ascii

SCHEMA = "doc_id long, text string, lang string, source string, size int, pos string"
RNG = random.Random(5)
VOCABULARY = ["".join(RNG.choices("abcdeilmnorst", k=RNG.randint(2, 8))) for _ in range(400)]


def _prose(words):
    return " ".join(RNG.choices(VOCABULARY, k=words))


def _rows():
    base = _prose(60)
    near = [" ".join(w if i != k else "changed" for i, w in enumerate(base.split())) for k in (3, 20, 21, 40)]
    texts = [base, base.upper(), base, *near, None, "", "one two", "One  two", "İ ß 日本語 😀", _prose(30), _prose(5),
             "x" * 40_000, _prose(6_000), "\t\n", *[_prose(25) for _ in range(12)]]
    # The last two columns clash with names that operators use.
    rows = [(i * 3, t, "en" if i % 4 else None, None if i % 5 == 0 else f"s{i % 3}", i, "p") for i, t in enumerate(texts)]
    return rows + [(None, base, None, None, None, None), (None, None, None, None, None, None)]


ROWS = _rows()


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_copies(docs, empty):
    got = sorted((r.doc_id is None, r.doc_id or 0, r.keep_id, r.group_size, r.kept, r.text_sha256)
                 for r in exact_copies.copy_groups(docs).collect())
    groups = {}
    for row in ROWS:
        groups.setdefault(lower_ascii(row[1] or ""), []).append(row[0])
    expected = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected += [(i is None, i or 0, keep, len(ids), i == keep, digest) for i in ids]
    assert got == sorted(expected)
    kept = exact_copies.drop_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert exact_copies.copy_groups(empty).count() == exact_copies.drop_copies(empty).count() == 0


def test_chunks_of_long_texts_are_cut_by_content(spark):
    text = _prose(8_000)
    df = spark.createDataFrame([(1, text), (2, "new words " + text), (3, text)], "doc_id long, text string")
    chunks = exact_copies.chunk_digests(df).groupBy("doc_id").agg(F.collect_set("digest").alias("d")).collect()
    by_id = {r.doc_id: {bytes(d) for d in r.d} for r in chunks}
    assert by_id[1] == by_id[3] and len(by_id[1]) > 3 and len(by_id[1] & by_id[2]) >= len(by_id[1]) - 2


def test_repeated_rows_keep_one(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b")], "doc_id long, text string")
    assert sorted(r.kept for r in exact_copies.copy_groups(df).collect()) == [False, True, True]


def test_different_texts_without_an_id_or_with_the_same_all_stay(spark):
    rows = [(None, "a"), (None, "b"), (None, "B"), (None, None), (1, "c"), (1, "d"), (1, "d"), (2, "d"), (2, "e"), (3, "a")]
    kept = exact_copies.drop_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, (r.text or "").lower()) for r in kept) == [
        (0, ""), (0, "b"), (1, "c"), (2, "d"), (2, "e"), (3, "a")]


def test_near_copies(docs, empty):
    sets = {}
    for doc_id, text, *_ in ROWS:
        words = WORDS.findall(lower_ascii(text or ""))
        if doc_id is not None:
            sets[doc_id] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    component = {d: d for d in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    got = {r.doc_id: (r.n_shingles, r.component_id)
           for r in near_copies.near_copy_components(docs).collect() if r.doc_id is not None}
    assert got == {d: (len(sets[d]), component[d]) for d in sets}
    assert near_copies.drop_near_copies(docs.filter("doc_id IS NOT NULL")).count() == len(set(component.values()))
    assert near_copies.near_copy_components(empty).count() == 0


def test_large_groups_are_joined_without_missing_a_link():
    rng = np.random.default_rng(1)
    points = np.sort(rng.uniform(0, 100, 300))
    labels = near_copies.join_until_one_rests(300, lambda i: abs(points - points[i]) <= 0.6)
    expected = np.append(0, np.cumsum(np.diff(points) > 0.6))
    assert len(set(zip(labels, expected))) == len(set(labels)) == len(set(expected))


def test_mix_reaches_its_targets(spark, docs, empty):
    many = spark.createDataFrame([(i, _prose(10 + i % 7), None if i % 4 == 3 else f"s{i % 4}") for i in range(3000)],
                                 "doc_id long, text string, source string")
    planned = mixing.planned_copies(many).join(many, "doc_id").groupBy("source").agg(
        F.first("source_size").alias("size"), F.first("target").alias("target"), F.sum(F.col("size") * F.col("copies")).alias("taken"),
        F.max("copies").alias("most")).collect()
    total = sum(r.size for r in planned)
    assert abs(sum(r.target for r in planned) - 1.5 * total) < 1e-6 * total
    weights = {"s0": 3, "s1": 1, "s2": 2, None: 3}
    level = max(r.target / weights[r.source] for r in planned)
    for r in planned:
        assert r.most <= 2 and abs(r.taken - r.target) < 0.1 * r.target
        assert r.target == pytest.approx(min(2 * r.size, level * weights[r.source]))
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    assert sorted(map(str, mixed.collect())) == sorted(map(str, mixing.mix(docs.repartition(2)).collect()))
    assert mixing.mix(empty).count() == 0


def test_fingerprints_of_edited_texts(docs, empty):
    got = {(r.doc_id, r.n_chars): r for r in fingerprints.compare_with_edits(docs, ranges=4).collect()}
    order = sorted(((-1 if r[0] is None else r[0]), r[1] or "") for r in ROWS)
    for (doc_id, text), (_, following) in zip(order, order[1:] + order[:1]):
        row, part = got[None if doc_id < 0 else doc_id, len(text)], len(text) // 4
        changed = text[:len(text) - part] + following[:part]
        assert row.edited_sha256 == hashlib.sha256(changed.encode()).hexdigest()
        assert row.fingerprint == fingerprints.fingerprint(text)
        assert 0 <= row.near_next <= 1 and 0 <= row.near_edited <= 1
    long = next(r for r in got.values() if 20_000 < r.n_chars < 40_000)
    assert long.near_edited > long.near_next
    assert fingerprints.compare_with_edits(empty).count() == 0


def test_every_byte_of_a_short_text_counts():
    for size in range(1, 20):
        text = "abcdefghijklmnopqrst"[:size]
        changed = [text[:i] + "X" + text[i + 1:] for i in range(size)]
        digests = [fingerprints.fingerprint(t) for t in changed]
        assert all(fingerprints.likeness(fingerprints.fingerprint(text), d) < 1 for d in digests)


def test_languages_of_held_out_texts(spark, docs, empty):
    letters = {"xx": "abcdefgh", "yy": "efghijklm", "zz": "éèñabü"}
    rows = [(i, " ".join("".join(RNG.choices(chars, k=5)) for _ in range(20)), lang)
            for i, (lang, chars) in enumerate(list(letters.items()) * 40)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    filters = language.fit_language_filters(df.filter("doc_id < 90"))
    held_out = language.identify_languages(df.filter("doc_id >= 90"), filters)
    assert held_out.filter("lang = lang_pred AND score BETWEEN 0 AND 1").count() == 30
    odd = {r.doc_id: r for r in language.identify_languages(docs.select("doc_id", "text"), filters).collect()}
    assert odd[21].lang_pred == odd[24].lang_pred == "und" and len(odd) == len(ROWS) - 1
    nothing = language.identify_languages(docs.select("doc_id", "text"), language.fit_language_filters(empty))
    assert nothing.filter("lang_pred = 'und' AND score = 0").count() == len(ROWS)


def test_toxicity_is_learned_from_document_labels(spark, docs, empty):
    def text(toxic):
        sentences = [_prose(8) for _ in range(5)]
        if toxic:
            sentences[2] += " you " + RNG.choice(["vilename", "badword"])
        return ". ".join(sentences)

    df = spark.createDataFrame([(i, text(i % 3 == 0), int(i % 3 == 0)) for i in range(600)],
                               "doc_id long, text string, toxic int")
    scorer = toxicity.fit_sentence_scorer(df.filter("doc_id < 450"))
    scored = toxicity.score_toxicity(df.filter("doc_id >= 450").withColumn("own", F.col("text")), scorer).collect()
    assert min(r.score for r in scored if r.toxic) > max(r.score for r in scored if not r.toxic)
    assert all("you " in r.own[r.worst_start:r.worst_end] for r in scored if r.toxic)
    assert toxicity.score_toxicity(docs.select("doc_id", "text"), scorer).filter("score BETWEEN 0 AND 1").count() == len(ROWS)
    unlabelled = toxicity.fit_sentence_scorer(empty.withColumn("toxic", F.lit(1)))
    assert unlabelled.score("any words")[0] < 0.01


def test_license_templates(docs):
    scan = licenses.LicenseScanner().scan
    assert scan("Released under the MIT License.")[:6] == (5, 1, 3, 3, "mit", "mit,mit-notice")
    assert scan("an mit, license; MIT license apache-license")[1:5] == (3, 1, 5, "apache,mit")
    assert scan("This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                "Lesser General Public License as published by the Free Software Foundation")[5] == "gpl,lgpl-text"
    assert scan("this is free software you can redistribute it and modify it")[5:7] == ("", 0.0)
    assert scan("") == (0, 0, None, None, "", "", 0.0, [])
    assert [n["start"] for n in scan("Released under the MIT License. Under the MIT license")[7]] == [0, 5]

    automaton = licenses.TokenAutomaton("a [b c] {2} d")
    for text, end in (("a d", 2), ("a b c d", 4), ("a x y d", 4), ("a b d", 3), ("a x y z d", None), ("b d", None)):
        assert automaton.match(text.split(), 0) == end
    assert licenses.scan_licenses(docs.select("doc_id", "text")).count() == len(ROWS)


@pytest.mark.parametrize("text, labels", [
    ("licensed under the GNU General Public License, version 3.", "gpl,gpl-3-notice"),
    ("licensed under the GNU General Public License v2", "gpl,gpl-2-notice"),
    ("licensed under the GNU General Public License.", "gpl,gpl-notice"),
    ("licensed under the GNU Affero General Public License, version 3", "agpl-3-notice,gpl"),
    ("licensed under the terms of the GNU Lesser General Public License version 2.1", "gpl,lgpl-2.1-notice"),
    ("licensed under the GNU Lesser General Public License", "gpl,lgpl-notice"),
    ("Licensed under CC BY-NC 4.0.", "cc-by-nc-notice"),
    ("Licensed under CC BY-NC-ND 4.0.", "cc-by-nc-nd-notice"),
    ("Licensed under CC BY 4.0.", "cc-by-notice"),
])
def test_notices_of_like_licenses_are_told_apart(text, labels):
    assert licenses.LicenseScanner().scan(text)[5] == labels


@pytest.mark.parametrize("label", ["mit-text", "isc-text", "bsd-2-text", "bsd-3-text"])
def test_license_texts_with_changed_conditions_do_not_pass(label):
    scan = licenses.LicenseScanner().scan
    text = re.sub(r"\[[^]]*\] ?", "", dict(licenses.TEMPLATES)[label]).replace("{12}", "the authors")
    assert scan(text)[5:7] == (label, 1.0)
    # A made-up change of the last condition.
    assert scan(text.replace("be liable", "not be sued"))[5:7] == ("", 0.0)


def test_main_text_of_pages(spark):
    def page(body):
        return f"<html><head><title>t</title></head><body><nav>menu</nav>{body}<footer>foot</footer></body></html>"

    rows = [(1, "http://a.com/x/1", page("<article><h1>Head &amp; more</h1><p>one <b>two</b>\n three<p>four</article>")),
            (2, "http://b.com/x/1", page("<p>Welcome to us</p><p>own text</p><p>Call now</p>")),
            (3, "http://b.com/x/2", page("<p>Welcome to us</p><p>other text</p><p>Call now</p>")),
            (4, "http://c.com/", page("<div class='cookie-notice'>ok?<div>x</div></div><script>'</p>'</script><p>rest")),
            (5, None, None), (6, "http://d.com", ""), (7, "http://d.com", "<p")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in page_text.extract_main_text(df, ranges=3).collect()}
    assert got == {1: "Head & more\n\none two three\n\nfour", 2: "own text", 3: "other text", 4: "rest", 5: "", 6: "", 7: ""}
    assert page_text.extract_main_text(df.limit(0)).count() == 0


@pytest.mark.parametrize("html, text", [
    ("<html class='has-sidebar'><body class='no-sidebar'><p>one<p>two</body></html>", "one two"),
    ("<body><main id='menu'><article class='post comments-open'><p>one</p>two</article></main>", "one two"),
    ("<article>one<article class='comment'>reply</article>two</article>", "one two"),
    ("<article><p class='ad'>buy<p>one</p><p class='ad'>buy <b>now</b><h2>two</h2></article>", "one two"),
    ("<article><div><p class='ad'>buy</div>one</article>", "one"),
    ("<article><ul><li class='share'>x<ul><li>y</li><li>z</ul>x<li>one</ul>two</article>", "one two"),
    ("<article><ul><li>one<li class='share'>x</ul>two</article>", "one two"),
    ("<article><table><tr><td class='ad'>x<table><tr><td>y</table><td>one<tr class='ad'><td>x</table>two</article>", "one two"),
    ("<article><div class='ad'>x<div>y</div><p>x</div>one</article>", "one"),
])
def test_only_the_named_element_is_left_out(html, text):
    assert " ".join(line for line, _ in page_text.page_lines(html)) == text


def test_common_lines_are_a_longest_common_subsequence():
    for _ in range(50):
        a, b = ([RNG.choice("abcd") for _ in range(RNG.randint(0, 9))] for _ in range(2))
        longest = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                longest[i + 1][j + 1] = longest[i][j] + 1 if x == y else max(longest[i][j + 1], longest[i + 1][j])
        assert len(page_text.common_lines(a, b)) == longest[-1][-1]


def test_elias_fano_finds_what_it_holds():
    rng = np.random.default_rng(3)
    for size, top in ((1, 1), (3, 1 << 63), (1000, 1200), (5000, 1 << 40), (5000, 1 << 63)):
        values = np.unique(rng.integers(0, top, size, dtype=np.uint64))
        wanted = np.concatenate([values, rng.integers(0, top, 500, dtype=np.uint64), [0, 2**64 - 1]]).astype(np.uint64)
        at = np.searchsorted(values, wanted)
        held = values[np.minimum(at, len(values) - 1)] == wanted
        coded = EliasFano.encode(values)
        assert (coded.find(wanted) == np.where(held, at, -1)).all()
        assert (coded.successor(wanted) == at).all()
    assert (EliasFano.encode(np.zeros(0, np.uint64)).find(np.array([1], np.uint64)) == -1).all()


def test_text_probabilities(docs, empty):
    train = docs.filter("doc_id % 2 = 0 OR doc_id IS NULL")
    counts = {}
    for row in ROWS:
        if row[0] is None or row[0] % 2 == 0:
            for w in WORDS.findall(lower_ascii(row[1] or "")) + [""]:
                counts[w] = counts.get(w, 0) + 1
    n = sum(counts.values())
    got = language_model.score_texts(docs.select("doc_id", "text"), train).collect()
    texts = {r[0]: r[1] or "" for r in ROWS}
    for r in got:
        if r.doc_id is not None:
            words = WORDS.findall(lower_ascii(texts[r.doc_id])) + [""]
            base = sum(np.log10((counts.get(w, 0) + 0.5) / (n + 0.5 * (len(counts) + 1))) for w in words)
            assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), n)
            assert r.base_score == pytest.approx(base) and r.score <= 0
    assert len(got) == len(ROWS)
    assert language_model.score_texts(docs.select("doc_id", "text"), empty).count() == len(ROWS)


@pytest.mark.parametrize("share", [None, 0.01, 2.0])
def test_rare_pairs_count_in_a_large_corpus(spark, monkeypatch, share):
    if share:
        # Some or all of the model is outside the trie.
        monkeypatch.setattr(language_model, "WORD_SHARE", share)
        monkeypatch.setattr(language_model, "PAIR_SHARE", share)
    texts = [_prose(30_000) for _ in range(10)] + ["rareword follower", "a rareword follower", "rareword once"]
    asked = ["rareword follower", "follower rareword", "unseen rareword follower", "", texts[0][:2_000]]
    words, pairs = Counter(), Counter()
    for text in texts:
        found = text.split() + [""]
        words.update(found)
        pairs.update(zip(found[-1:] + found, found))
    n = sum(words.values())
    given = Counter()
    for (first, _), k in pairs.items():
        given[first] += (k - 0.5) / words[first] if k >= 2 else 0

    def probability(first, word):
        k = pairs[first, word]
        alone = (words[word] + 0.5) / (n + 0.5 * (len(words) + 1))
        return ((k - 0.5) / words[first] if k >= 2 else 0) + (1 - given[first]) * alone

    train = spark.createDataFrame([(t,) for t in texts], "text string")
    got = language_model.score_texts(spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string"), train)
    for r in got.collect():
        found = asked[r.doc_id].split() + [""]
        expected = sum(np.log10(probability(*pair)) for pair in zip(found[-1:] + found, found))
        assert r.score == pytest.approx(expected, abs=2e-4 * len(found))


def test_pair_probabilities_sum_to_one():
    words = np.arange(1, 6, dtype=np.uint64)
    counts, pairs, pair_n = np.array([50, 40, 30, 20, 10]), np.array([1, 7, 14]), np.array([30, 20, 15])
    total = counts.sum() + 0.5 * 6
    trie = language_model.NgramTrie.build(words, counts, words, pairs, pair_n, total)
    unknown = np.uint64(99)

    def given(word, context):
        # What the unknown word and the context themselves cost is taken off.
        whole, pair = (trie.score(np.array(x, np.uint64), np.array([0]))[2][0] for x in ([unknown, context, word], [unknown, word]))
        alone = {w: np.log10((c + 0.5) / total) for w, c in zip(words, counts)}
        return 10 ** (whole - pair + alone[word] - alone[context])

    for context in words:
        rest = 10 ** (trie.rest_scores[int(context) - 1] * (-language_model.LOWEST / 65535))
        assert sum(given(w, context) for w in words) + rest * 0.5 / total == pytest.approx(1, abs=1e-3)


def test_segmentations_are_the_best_and_decode_to_the_text(docs):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    segmenter = segmentation.Segmenter(*segmentation.load_pieces(model), 4)

    def every(word):
        if not word:
            return [(0.0, ())]
        found = []
        for end in range(1, len(word) + 1):
            piece = segmenter.pieces.get(word[:end])
            if piece:
                found += [(piece[1] + s, (piece[0], *ids)) for s, ids in every(word[end:])]
            elif end == 1:
                ids = segmenter._bytes(word[0])
                found += [(segmentation.BYTE_SCORE * len(ids) + s, (*ids, *rest)) for s, rest in every(word[1:])]
        return found

    for text in ("hello", "the 日x", "a  b", "ends "):
        segmenter.learn([text])
        ids, best = segmenter.encode(text)
        expected = sorted((s for s, _ in every("▁" + text.replace(" ", "▁"))), reverse=True)[:4]
        assert [b["score"] for b in best] == pytest.approx(expected)
        assert segmenter.decode(ids) == text
    got = segmentation.segment_texts(docs.select("doc_id", "text"), model)
    assert got.filter("restored AND n_pieces = size(ids)").count() == len(ROWS)


def test_near_copies_with_missing_and_repeated_ids(spark):
    text, other = _prose(80), _prose(80)
    near = text.replace(text.split()[40], "changed")
    rows = [(5, text), (5, other), (9, near), (None, near + " end"), (None, other + " end"), (None, _prose(50)), (7, None), (7, ""), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = near_copies.drop_near_copies(docs).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in kept) == sorted(
        (i or 0, t or "") for i, t in (rows[0], rows[1], rows[5], *rows[6:]))
    ids = [r.component_id for r in near_copies.near_copy_components(docs).filter("n_shingles > 0").collect()]
    assert sorted(i for i in ids if i) == [5] * 5 and ids.count(None) == 1


def test_rows_of_one_template_are_compared_by_their_rare_columns():
    rng = np.random.default_rng(6)
    template = np.arange(100, dtype=np.uint64)
    own = [rng.integers(1000, 2**60, 100, dtype=np.uint64) for _ in range(1500)]
    sets = [np.unique(np.concatenate([template, o])) for o in own]
    # Some rows have a near copy, and some of these another.
    for k in range(0, 60, 3):
        sets.append(np.unique(np.append(sets[k][:-5], np.uint64(k + 500))))
        sets.append(np.unique(np.append(sets[-1][:-20], np.uint64(k + 700))))
    labels = near_copies.block_components(sets)
    found = {}
    for i, label in enumerate(labels):
        found.setdefault(label, set()).add(i)
    groups = [{k, 1500 + 2 * n, 1501 + 2 * n} for n, k in enumerate(range(0, 60, 3))]
    assert [g for g in found.values() if len(g) > 1] == groups


def test_long_clean_texts_are_not_toxic(spark):
    # Made-up sentences; one word marks the toxic documents.
    rows = [(i, ". ".join(_prose(8) for _ in range(5)) + (" vileword." if i % 5 == 0 else "."), int(i % 5 == 0)) for i in range(400)]
    scorer = toxicity.fit_sentence_scorer(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    clean = " ".join(t for _, t, toxic in rows if not toxic)
    assert scorer.score(clean * 5)[0] < 0.3 < scorer.score(clean * 5 + " such a vileword")[0]
    assert scorer.score("")[1] is None


def test_sources_come_near_their_targets(spark):
    sizes = [RNG.choice((3, 10, 60, 300)) for _ in range(240)]
    rows = [(i % 7 or None, " ".join(["w"] * n) + f" {i}", f"s{i % 4}", 0.5) for i, n in enumerate(sizes)]
    plan = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string, rate double"))
    taken = {r.source: r.n for r in plan.groupBy("source").agg(F.sum(F.size(F.split("text", " "))).alias("n")).collect()}
    targets = {r.source: r.target for r in mixing.source_targets(spark.createDataFrame(
        [(r[2], len(r[1].split())) for r in rows], "source string, size long")).collect()}
    assert all(abs(taken[s] - t) <= 0.05 * t for s, t in targets.items())


def test_columns_of_the_input_give_way_to_results(spark):
    docs = spark.createDataFrame([(1, "some text here", "old", "old")], "doc_id long, text string, Score string, labels string")
    assert [c.lower() for c in licenses.scan_licenses(docs).columns].count("score") == 1
    assert toxicity.score_toxicity(docs, toxicity.SentenceScorer(np.zeros(0, np.int64), np.zeros(0), -8.0)).first().score < 0.01


def test_long_words_are_segmented_in_bounded_memory():
    pieces = {p: (i, -1.0 - i / 10) for i, p in enumerate(["a", "b", "ab", "ba", "aba", "▁"])}
    segmenter = segmentation.Segmenter(pieces, list(range(100, 356)), 3)
    word = "ab" * 4000
    tracemalloc.start()
    found = segmenter.search(word)
    assert tracemalloc.get_traced_memory()[1] < 60_000_000
    tracemalloc.stop()
    assert len(found) == 3 and found[0][0] >= found[1][0] >= found[2][0]


def test_remembered_words_take_little_memory():
    letters = "abcdefghij▁"
    pieces = {p: (i, -3.0 * len(p)) for i, p in enumerate([*letters, *(a + b for a in letters for b in letters)], start=1000)}
    segmenter = segmentation.Segmenter(pieces, list(range(256)), 2)
    # Made-up words of 20 letters.
    text = " ".join("".join(RNG.choices("abcdefghij", k=20)) for _ in range(20_000))
    tracemalloc.start()
    segmenter.learn([text])
    segmenter.split.clear()
    taken = tracemalloc.get_traced_memory()[0] / len(segmenter.words)
    tracemalloc.stop()
    assert taken < 600


def test_counts_give_way_to_the_model(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(language_model, "run_dir", lambda spark, name: str(tmp_path / name))
    texts = spark.createDataFrame([(1, "a b a b"), (2, "a b")], "doc_id long, text string")
    assert language_model.score_texts(texts, texts).count() == 2
    assert spark.read.parquet(str(tmp_path / "word-counts" / "counts")).count() == 0
