"""Each corpus operator against a brute-force version, a round trip or held-out labels.

All texts are made up for these tests, odd and damaged ones included.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardwatch.llm import (
    bpe, decontamination, line_dedup, lm_score, ngram_join, quality_rules, repeats, sharding, span_dedup, toxicity, warc,
)
from cardwatch.llm.columns import read_table
from cardwatch.llm.components import components

WORDS = [f"w{i}" for i in range(400)]
SCHEMA = "doc_id long, text string, N_WORDS string, score string"  # extra columns whose names clash


def prose(seed: int, n: int) -> str:
    rnd = random.Random(seed)
    return " ".join(rnd.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    base = prose(1, 120)
    texts = [
        None, "", " \n\t", "One", base, base, base.replace("w1", "W1"), base + " more words", prose(2, 30000), "x" * 300_000,
        "a b c a b c a b c", "é É   ß 漢字 😀", f"{base}\n{prose(3, 60)}\n{prose(4, 60)}", "# | # | #", "dup\ndup\n\ndup",
    ]
    rows = [(i, t, "x", None) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[4], (None, base, None, None), (None, None, None, None)], SCHEMA)


def texts_of(docs) -> list[tuple]:
    return [(r["doc_id"], r["text"]) for r in docs.collect()]


def test_quality_measurements_equal_a_plain_count(odd_docs):
    for row in quality_rules.quality_ledger(odd_docs).collect():
        text = row["text"] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        counts = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if x.strip(" \t\n\v\f\r")]
        got = [row[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
        symbols = len(re.findall(r"[#*$%&|<>]", text))
        assert got == [len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)]


def test_rule_ablation_counts_what_one_rule_removes(odd_docs):
    ledger = quality_rules.apply_policy(quality_rules.quality_ledger(odd_docs))
    bits = [r["failure_bits"] for r in ledger.collect()]
    for row in quality_rules.rule_ablation(ledger).collect():
        bit = quality_rules.mask_of([row["rule"]])
        assert row["n_failed"] == sum(bool(b & bit) for b in bits)
        assert row["n_removed_by_it_alone"] == bits.count(bit)


def test_shards_are_balanced_gapless_and_mostly_stable(spark):
    rows = spark.range(5000).select(F.col("id").alias("k"), F.lit(1).alias("SHARD"))
    few, more = (sharding.assign_shards(rows, "k", n, load_factor=f).cache() for n, f in ((7, 1.0), (8, 1.25)))
    slots = few.groupBy("shard").agg(F.count("*").alias("n"), F.max("slot").alias("last"), F.countDistinct("slot").alias("d"))
    sizes = [(r["n"], r["last"] + 1, r["d"]) for r in slots.collect()]
    assert all(n == last == d for n, last, d in sizes) and max(sizes)[0] - min(sizes)[0] <= 1 and len(sizes) == 7
    loose = sharding.assign_shards(rows, "k", 7, load_factor=1.25)
    assert max(r["count"] for r in more.groupBy("shard").count().collect()) <= -(-5000 * 5 // 4 // 8) + 1
    moved = loose.alias("a").join(more.alias("b"), "k").where("a.shard <> b.shard").count()
    assert moved < 5000 * 0.3
    assert sharding.assign_shards(rows.limit(0), "k", 3).count() == 0
    assert sharding.assign_shards(spark.sql("select cast(null as long) k, id from range(9)"), "k", 3).count() == 9


def test_similar_texts_equal_all_pairs(spark, odd_docs):
    rnd = random.Random(5)
    texts = [(1000 + i, " ".join(w if rnd.random() > rate else "zz" for w in prose(i % 6, 150).split(" ")))
             for i, rate in enumerate([0, 0.01, 0.02, 0.03, 0.05] * 12)]
    docs = odd_docs.select("doc_id", "text").where("doc_id is not null").distinct().union(spark.createDataFrame(texts, "doc_id long, text string"))
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets, root = {}, {}
    for i, text in texts_of(docs):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(lower))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
        root[i] = i
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) > 0 and root[a] != root[b]:
                least, most = sorted((root[a], root[b]))
                root = {i: least if r == most else r for i, r in root.items()}
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in ngram_join.similar_texts(docs).collect()}
    assert got == {i: (len(sets[i]), root[i]) for i in sets}
    kept = ngram_join.one_of_each_group(odd_docs)
    assert kept.columns == odd_docs.columns and kept.where("text like 'w%'").count() == 3


def test_prefix_tree_connects_what_all_pairs_connect():
    rnd = np.random.default_rng(3)
    base = [np.unique(rnd.integers(0, 1 << 62, 40, np.uint64)) for _ in range(4)]
    sets = [np.unique(np.concatenate((rnd.permutation(base[i % 4])[: 40 - i % 9], rnd.integers(0, 99, i % 7, np.uint64)))) for i in range(80)]
    sets = list({s.tobytes(): s for s in sets}.values())
    same = lambda x, y: ngram_join.similar(len(np.intersect1d(x, y)), len(x), len(y))
    pairs = {(i, j) for i in range(len(sets)) for j in range(i) if same(sets[i], sets[j])}

    def groups(links):
        root = list(range(len(sets)))
        for a, b in links:
            root = [min(root[a], root[b]) if r in (root[a], root[b]) else r for r in root]
        return root

    found = ngram_join.link_group(list(range(len(sets))), sets)
    assert set(found) <= pairs and len(found) < len(sets) and groups(found) == groups(pairs)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 140)}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_contamination_equals_a_window_scan(spark, odd_docs):
    base, long = prose(1, 120).split(" "), prose(2, 30000).split(" ")
    items = [("a", prose(1, 120)[40:200]), ("b", "One"), ("c", None), ("d", "..."), (None, prose(2, 40))]
    # Windows of 12 and 13 common words, a short item that reads like a piece, and a piece that many items share.
    items += [(f"e{n}", " ".join(["q", *base[50 : 50 + n], "r"])) for n in (12, 13)] + [("f", " ".join(long[500:507]))]
    items += [(f"g{i}", " ".join([*prose(30 + i, 8 + i % 7).split(" "), *long[500 + i % 3 : 509 + i]])) for i in range(20)]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    words = decontamination.folded_words
    for limit in (10**6, 5000):  # as one automaton and as several
        for row in decontamination.mark_contamination(odd_docs, benchmark, max_chars=limit).collect():
            doc, hit, found, places = words(row["text"]), set(), set(), {}
            for n in {min(13, len(words(text))) for _, text in items} - {0}:
                for at in range(len(doc) - n + 1):
                    places.setdefault(tuple(doc[at : at + n]), []).append(at)
            for name, text in items:
                item = words(text)
                for i in range(max(1, len(item) - 12) if item else 0):
                    window = tuple(item[i : i + 13])
                    for at in places.get(window, []):
                        hit |= set(range(at, at + len(window)))
                        found.add(name or "")
            assert (row["n_words"], row["n_hit"], row["items"]) == (len(doc), len(hit), sorted(found))
            for span in row["spans"]:
                assert words(row["text"][span["start_char"] : span["end_char"]]) == doc[span["first"] : span["end"]]


def test_bpe_equals_the_tokenizers_library(odd_docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY_FILE)
    library = Tokenizer.from_file(path)
    special = odd_docs.limit(1).select(F.lit(99).alias("doc_id"), F.lit("  a<|endoftext|> \n\n b  c<|endoftext|>").alias("text"), "N_WORDS", "score")
    for row in bpe.encode_and_decode(odd_docs.union(special), path, lexicon_words=50).collect():
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["ids"] == ids and row["n_tokens"] == len(ids)
        assert row["decoded_sha256"] == hashlib.sha256((row["text"] or "").encode()).hexdigest()


def test_automaton_is_minimal_and_numbers_its_words():
    words = sorted(a + b for a in (b"un", b"re", b"pre") for b in (b"do", b"doing", b"pack", b"packing"))
    automaton = bpe.minimal_automaton(words)
    assert bpe.look_up(automaton, words).tolist() == list(range(len(words)))
    assert bpe.look_up(automaton, [b"", b"und", b"undoings", b"zz"]).tolist() == [-1] * 4
    assert automaton.shape[1] < sum(map(len, words)) / 2


def test_line_dedup_cuts_later_copies_only(spark, odd_docs):
    shared = "\n".join(prose(100 + i, 12) for i in range(12))
    docs = spark.createDataFrame([(i, f"{prose(i, 9)}\n{shared}\n{prose(50 + i, 9)}") for i in range(4)], "doc_id long, text string")
    got = {r["doc_id"]: r for r in line_dedup.remove_repeated_lines(docs).collect()}
    before = dict(texts_of(docs))
    assert got[0]["text"] == before[0] and got[0]["n_removed_lines"] == 0
    for i in (1, 2, 3):
        assert got[i]["n_removed_lines"] >= 6 and got[i]["text"].startswith(prose(i, 9)) and got[i]["text"].endswith(prose(50 + i, 9))
    assert line_dedup.remove_repeated_lines(odd_docs).count() == odd_docs.count()


def test_line_dedup_equals_a_search_for_all_repeated_passages(spark):
    rnd = random.Random(11)
    passages = [[prose(1000 * k + i, 60 // k) for i in range(k)] for k in (1, 2, 3, 5, 8)] * 6
    texts = []
    for n in range(60):
        own = [prose(9000 + 20 * n + i, rnd.choice([3, 9, 25])) for i in range(8)]
        texts.append([*own[:4], *passages[n // 2], *own[4:], "", prose(99, 12)])
    docs = spark.createDataFrame([(i, "\n".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    seen, expected = set(), {}
    for n, lines in enumerate(texts):
        gone = set()
        for a in range(len(lines)):
            for b in range(a + 1, len(lines) + 1):
                body = "\n".join(lines[a:b])
                if len(body.split()) >= line_dedup.MIN_WORDS:
                    gone |= set(range(a, b)) if body in seen else set()
                    seen.add(body)
        expected[n] = "\n".join(line for i, line in enumerate(lines) if i not in gone)
    # Chunks this long are whole texts, which leaves the runs to find every passage.
    assert dict(texts_of(line_dedup.remove_repeated_lines(docs, mean_lines=1 << 40))) == expected
    for n, text in texts_of(line_dedup.remove_repeated_lines(docs)):
        assert len(set(passages[n // 2]) & set(text.split("\n"))) == (len(passages[n // 2]) if n in (0, 2, 4, 6, 8) else 0)


def test_line_dedup_compares_bytes_where_hashes_are_equal(spark, monkeypatch):
    shared = "\n".join(prose(100 + i, 12) for i in range(6))
    docs = spark.createDataFrame([(0, shared), (1, f"{prose(1, 30)}\n{shared}"), (2, prose(2, 40))], "doc_id long, text string")
    same_hash = lambda data, digest_size: SimpleNamespace(digest=lambda: bytes(digest_size))
    monkeypatch.setattr(line_dedup, "blake2b", same_hash)
    assert dict(texts_of(line_dedup.remove_repeated_lines(docs))) == {0: shared, 1: prose(1, 30), 2: prose(2, 40)}


def test_span_dedup_removes_long_repeated_passages(spark, odd_docs):
    passage = prose(7, 60) + ". " + prose(8, 5) + "."
    docs = spark.createDataFrame([(i, f"{prose(20 + i, 15)}.\n{passage}\n{prose(40 + i, 15)}.") for i in range(3)] + [(9, prose(90, 80))], "doc_id long, text string")
    got = dict(texts_of(span_dedup.remove_repeated_spans(docs)))
    before = dict(texts_of(docs))
    assert got[0] == before[0] and got[9] == before[9]
    for i in (1, 2):
        assert passage[:60] not in got[i] and prose(20 + i, 15) in got[i] and prose(40 + i, 15) in got[i]
    assert span_dedup.remove_repeated_spans(odd_docs).count() == odd_docs.count()


def test_span_dedup_finds_passages_at_any_offset_in_unpunctuated_text(spark):
    passages = [prose(5000 + i, 60) for i in range(50)]
    texts = [f"{prose(6000 + i, 20 + i % 13)} {passages[i % 50]} {prose(7000 + i, 30)}" for i in range(100)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = dict(texts_of(span_dedup.remove_repeated_spans(docs)))
    for i in range(50):
        middle = " ".join(passages[i].split(" ")[25:35])
        assert got[i] == texts[i] and middle not in got[50 + i]
        assert got[50 + i].startswith(prose(6050 + i, 20 + (50 + i) % 13)) and got[50 + i].endswith(prose(7050 + i, 30))


@pytest.mark.parametrize("filter_keys", [repeats.FILTER_KEYS, 7])
def test_only_spans_that_repeat_are_sent_with_their_places(spark, monkeypatch, filter_keys):
    sent, stored = [], repeats.stored

    def watched(df, name):
        found = stored(df, name)
        if name == "maybe_repeated_spans":
            sent.append(found.select(F.explode("spans")).count())
        return found

    monkeypatch.setattr(repeats, "stored", watched)
    rnd = random.Random(3)
    hashes = [rnd.getrandbits(64) - (1 << 63) for _ in range(500)]
    docs = [(doc, -doc, doc * 7, [(place, rnd.choice(hashes)) for place in range(rnd.randrange(12))] or None) for doc in range(60)]
    schema = "doc long, __id_hash long, __text_hash long, spans array<struct<place: long, hash: long>>"
    found = repeats.later_copies(spark.createDataFrame([*docs, docs[-1]], schema), filter_keys)

    places = {(doc, place): h for doc, _, _, spans in docs for place, h in spans or []}
    firsts = {h: place for place, h in sorted(places.items(), reverse=True)}
    later = {place for place, h in places.items() if firsts[h] != place}
    assert sorted((-r["__id_hash"], p) for r in found.collect() for p in r["__places"]) == sorted(later)
    many = Counter(h for _, _, _, spans in [*docs, docs[-1]] for _, h in spans or [])
    assert sent == [sum(n for n in many.values() if n > 1)]


def test_archives_give_back_every_page(spark, scratch):
    long = "é漢\r\n\r\nWARC/1.1\r\n" * 400
    pages = [(1, "http://a\r\nX: y", long), (2, None, long), (3, "u", long), (4, "u", "short"), (5, "u", "short"), (6, "u", None), (None, None, long), (7, "u", "")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    path = os.path.join(scratch, "warc")
    warc.write_archives(df, path, chunk_chars=700)
    chunks = warc.read_archives(spark, path).orderBy("record_id", "chunk_number").collect()
    for page, _, html in pages:
        name = f"<urn:page:{'' if page is None else page}>"
        own = [c for c in chunks if c["record_id"] == name]
        data, last = (html or "").encode(), own[-1]
        assert last["is_last"] and last["intact"]
        assert (last["payload_bytes"], last["payload_digest"]) == (len(data), hashlib.sha1(data).hexdigest())
        if page in (1, 2):
            assert last["record_type"] == "revisit" and last["refers_to"] == "<urn:page:3>"
        else:
            assert last["record_type"] == "response" and b"".join(c["data"] for c in own) == data
    assert max(len(c["data"]) for c in chunks) < 2200


def test_toxicity_on_held_out_labels(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    rows = toxicity.toxic_documents(spark, folder).join(read_table(spark, folder, "labels"), "doc_id").where("held_out")
    right = rows.groupBy("toxic").agg(F.avg((F.col("predicted") == F.col("toxic")).cast("int")).alias("share")).collect()
    share = {r["toxic"]: r["share"] for r in right}
    # About 350 toxic texts in four languages teach the commoner terms only; clean texts must stay clean.
    assert share[0] > 0.99 and share[1] > 0.8


def test_toxicity_of_misspelled_and_quoted_words(spark, odd_docs):
    automaton = toxicity.LexiconAutomaton([toxicity.Term("idiot"), toxicity.Term("scum"), toxicity.Term("lowei", True)])
    words = ["idiot", "idiott", "idot", "idxot", "xidiot", "idiotic", "scum", "scam", "loweizzz", "lowe", "", "ünd"]
    assert automaton.match(words).tolist() == [0, 1, 1, 1, 1, 2, 0, 2, 0, 2, 2, 2]
    labelled = [(f"{prose(i, 20)} idiot", 1) for i in range(40)] + [(prose(i, 20), 0) for i in range(200)]
    labelled += [(f'{prose(i, 9)} he said "idiot" {prose(i, 9)}', 0) for i in range(2)]
    train = spark.createDataFrame(labelled, "text string, toxic int")
    docs = spark.createDataFrame([(0, "what an idiot"), (1, 'they said "idiot" to them'), (2, None)], "doc_id long, text string")
    score = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(docs, train).collect()}
    assert score[0] > 0.5 > score[1] and score[2] < 0.5
    assert toxicity.score_toxicity(odd_docs, train.limit(0)).where("predicted = 0").count() == odd_docs.count()


def test_quotation_marks_enclose_only_what_lies_between_a_pair():
    automaton = toxicity.LexiconAutomaton([toxicity.Term("idiot")])
    texts = {
        '"good" you idiot "bye"': [False], 'he wrote "you idiot" and "idiots"': [True, True], "„Idiot“ idiot «ein idiot»": [True, False, True],
        'a 5" idiot\nand 6" more': [False], "“idiot": [False], "»idiot«, “idiot”": [True, True], "": [],
    }
    found = toxicity.find_matches(automaton, list(texts))
    assert [[m.in_quotes for m in matches] for matches in found] == list(texts.values())


def test_words_that_introduce_a_quotation_are_learned_in_any_language(spark):
    labelled = [(f"{prose(i, 9)} du idiot {prose(i + 1, 9)}", 1) for i in range(400)] + [(prose(i, 20), 0) for i in range(800)]
    labelled += [(f"{prose(i, 9)} {verb} idiot {prose(i + 1, 9)}", 0) for i in range(10) for verb in ("sagte", "disait")]
    train = spark.createDataFrame(labelled, "text string, toxic int")
    assert toxicity.learn_quoting_words(train, "text", "toxic", [toxicity.Term("idiot")]) == {"sagte", "disait"}
    docs = spark.createDataFrame([(0, "du idiot"), (1, "er sagte idiot"), (2, "il disait idiot")], "doc_id long, text string")
    assert [r["predicted"] for r in toxicity.score_toxicity(docs, train).orderBy("doc_id").collect()] == [1, 0, 0]


def test_lm_score_prefers_texts_like_the_target(spark, odd_docs):
    docs = [(i, prose(i, 50), True) for i in range(20)] + [(i, "zq xj " * 50, False) for i in range(20, 60)]
    scored = lm_score.score_against_target(spark.createDataFrame(docs, "doc_id long, text string, good boolean"), "good")
    means = {r["good"]: r["s"] for r in scored.groupBy("good").agg(F.avg("score").alias("s")).collect()}
    assert means[True] < 0 < means[False]
    rows = lm_score.score_against_target(odd_docs.withColumn("good", F.lit(None).cast("boolean")), "good").collect()
    assert len(rows) == odd_docs.count() and all(r["score"] == (0 if r["text"] else None) for r in rows)


def test_a_target_text_does_not_vouch_for_itself(spark):
    texts = [(i, prose(i, 60), True) for i in range(30)] + [(i, "zq xj " * 50, False) for i in range(30, 60)]
    odd_one = "".join(random.Random(8).choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ", k=3000))  # labelled wrongly
    docs = spark.createDataFrame([*texts, (98, odd_one, True)], "doc_id long, text string, good boolean")
    scores = {r["doc_id"]: r["score"] for r in lm_score.score_against_target(docs, "good").collect()}
    trained = {r["doc_id"]: r["score"] for r in lm_score.score_texts(docs, lm_score.train(docs, "good")).collect()}
    assert trained[98] < -0.1 < scores[98] and all(scores[i] < 0 for i in range(30))
    alone = lm_score.score_against_target(docs.where("doc_id in (1, 40, 41)"), "good").collect()
    assert {r["doc_id"]: r["score"] == 0 for r in alone} == {1: True, 40: False, 41: False}


def test_lm_score_equals_exact_counts_of_very_many_grams(spark):
    rnd = random.Random(3)  # made-up text of random characters from many scripts
    texts = ["".join(chr(rnd.randrange(0x100, 0xD000)) for _ in range(9000)) for _ in range(30)] + ["", None]
    docs = spark.createDataFrame([(i, t, i % 3 == 0) for i, t in enumerate(texts)], "doc_id long, text string, good boolean")
    counts = [[Counter() for _ in range(5)] for _ in range(2)]
    grams = {i: [d[k : k + 4] for k in range(len(d) - 3)] for i, t in enumerate(texts) if t for d in [b"\n\n\n" + t.encode()]}
    for i, found in grams.items():
        for model in counts[i % 3 != 0 :]:
            for g in found:
                for c, key in zip(model, (g, g[:3], g[2:], g[2:3], g[3:]), strict=True):
                    c[key] += 1
    keys = lambda g: (g, g[:3], g[2:], g[2:3], g[3:])

    def losses(found, left_out):
        """Mean losses under both models, without the counts of ``left_out``, one list of grams a model."""
        own = [[Counter(keys(g)[level] for g in out) for level in range(5)] for out in left_out]
        totals = [sum(m[4].values()) - len(out) for m, out in zip(counts, left_out, strict=True)]
        for m in range(2):
            total = 0
            for g in found:
                four, three, two, before, one = (
                    (c[k] - o[k]) * totals[0] / totals[m] for c, o, k in zip(counts[m], own[m], keys(g), strict=True)
                )
                pair = (two + 4 * (one + 1) / (totals[0] + 256)) / (before + 4)
                total -= np.log((four + 4 * pair) / (three + 4))
            yield total / len(found)

    as_new = lm_score.score_texts(docs, lm_score.train(docs, "good"))
    for scored, own_left_out in ((as_new, False), (lm_score.score_against_target(docs, "good"), True)):
        for row in scored.collect():
            found = grams.get(row["doc_id"])
            left_out = [found if own_left_out and row["good"] else [], found if own_left_out else []]
            expected = pytest.approx(list(losses(found, left_out))) if found else [None, None]
            assert [row["target_loss"], row["background_loss"]] == expected
    assert lm_score.score_against_target(docs.where("doc_id >= 30"), "good").where("score is null").count() == 2
