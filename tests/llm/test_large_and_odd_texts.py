"""Corpus operators on texts that only a large corpus holds; all of them are made up for these tests."""

from __future__ import annotations

import os
import random

import numpy as np

from cardwatch.llm import bpe, line_dedup, warc

SPACES = [" ", " ", " ", "\n", "\t", "　", " ", "\x85"]


def test_a_page_of_very_many_segments_comes_back(spark, scratch):
    html = "".join(random.Random(1).choice("<p>é\r\n") for _ in range(30_000))
    pages = spark.createDataFrame([(1, "u", html), (2, "u", "short"), (3, None, html + "x")], "page_id long, url string, html string")
    spark.conf.set("spark.sql.files.maxRecordsPerFile", 7)
    try:
        warc.write_archives(pages.coalesce(1), os.path.join(scratch, "warc"), chunk_chars=10)
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    last = warc.read_archives(spark, os.path.join(scratch, "warc"), with_data=False).where("is_last").collect()
    assert sorted(r["payload_bytes"] for r in last) == sorted(len(h.encode()) for h in (html, "short", html + "x"))
    assert all(r["intact"] for r in last)


def library_and_path():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY_FILE)
    return Tokenizer.from_file(path), path


def test_encoding_works_where_no_word_occurs_twice(spark):
    library, path = library_and_path()
    for texts in (["Just one short text"], ["", None], []):
        docs = spark.createDataFrame([(t,) for t in texts], "text string")
        found = [r["ids"] for r in bpe.encode_and_decode(docs, path).collect()]
        assert found == [library.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_all_kinds_of_white_space_split_like_the_library():
    library, path = library_and_path()
    vocabulary = bpe.Vocabulary.from_file(path)
    rnd = random.Random(2)
    texts = ["".join(rnd.choice([*SPACES, "a", "é", "1", "."]) for _ in range(rnd.randrange(12))) for _ in range(20_000)]
    found = bpe.Encoder(vocabulary, bpe.Lexicon.compile(vocabulary, ["a", " a"])).encode(texts)
    assert [ids.tolist() for ids in found] == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]


def test_words_merged_together_equal_words_merged_alone():
    vocabulary = bpe.Vocabulary.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY_FILE))
    rnd = random.Random(5)
    words = [bytes(rnd.choices(b" aaabeehinorstt'1\xc3\xa9", k=rnd.randrange(140))) for _ in range(20_000)]
    assert vocabulary.merge_all(words) == [vocabulary.merge(word) for word in words]
    assert bpe.Vocabulary([bytes([b]) for b in range(256)], {}).merge_all([b"", b"ab"]) == [[], [97, 98]]


def test_the_lexicon_lists_no_more_words_than_asked(spark):
    docs = spark.createDataFrame([(" ".join(f"w{i}" for i in range(n)),) for n in range(2, 200)], "text string")
    for most in (1, 20, 1000):
        words = bpe.frequent_words(docs, n=most)
        assert len(words) <= most and (most == 1 or " w" in words)


def test_repeated_texts_full_of_blank_lines(spark):
    words = " ".join(f"w{i}" for i in range(30))
    text = f"{words}\n{words} more" + "\n" * 100_000 + f"the end of {words}"
    docs = spark.createDataFrame([(1, text), (2, text), (3, "\n" * 100_000)], "doc_id long, text string")
    found = {r["doc_id"]: r["text"] for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert found[1] == text and not found[2].strip()
    ranges = line_dedup.pieces(text.encode().split(b"\n"))
    assert len(ranges) < 20 or np.mean([b - a for a, b in ranges]) < 3
