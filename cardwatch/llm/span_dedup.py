"""Remove sentences that lie in a run of sentences which the corpus repeats.

Every run of ``run`` consecutive sentences is hashed and joined globally.  A
sentence goes when any run over it has an earlier copy, in another document or
further up in the same one.  Sentences longer than ``max_words`` words are cut
into pieces first, so a long passage holds several.  A cut lies where the hash
of two neighbouring words is the least within ``REACH`` words on either side:
equal passages are cut alike wherever they start.  Runs of fewer than
``min_chars`` characters are too common to mean a copy; there the run covers
``LONG_RUN`` sentences.

Null texts stay null, empty ones empty; what remains keeps its white space.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.columns import let, read_table, without
from cardwatch.llm.repeats import ROW_KEY, later_copies, with_row_key

RUN = 3
LONG_RUN = 8
MAX_WORDS = 12
MIN_CHARS = 40
REACH = 3
PLACE_BITS = 32  # a run's place is its first sentence and, in the low bits, its length


def sentences(text: Column, max_words: int = MAX_WORDS) -> Column:
    """The sentences of a text with the white space around them; joined they give it back."""

    def cuts(words: Column) -> Column:
        """After how many words each piece ends."""
        last = F.size(words)
        pairs = F.transform(F.sequence(F.lit(1), last - 1), lambda i: F.xxhash64(F.get(words, i - 1), F.get(words, i)))
        around = lambda hashes, i: F.slice(hashes, F.greatest(i - REACH, F.lit(1)), F.least(i, F.lit(REACH + 1)) + REACH)
        inner = let(
            pairs,
            lambda hashes: F.filter(
                F.sequence(F.lit(1), last - 1), lambda i: F.get(hashes, i - 1) == F.array_min(around(hashes, i))
            ),
        )
        return F.concat(inner, F.array(last))

    def pieces(sentence: Column) -> Column:
        whole = F.array(sentence)
        cut = let(
            F.split(sentence, "(?<= )(?=[^ ])"),
            lambda words: let(
                cuts(words),
                lambda ends: F.transform(
                    ends,
                    lambda end, i: let(
                        F.when(i == 0, 0).otherwise(F.get(ends, i - 1)),
                        lambda start: F.array_join(F.slice(words, start + 1, end - start), ""),
                    ),
                ),
            ),
        )
        return F.when(F.size(F.split(sentence, " ")) <= max_words, whole).otherwise(cut)

    return F.flatten(F.transform(F.split(text, r"(?<=[.!?\n])(?=[^.!?\n])"), pieces))


def remove_repeated_spans(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", run: int = RUN, max_words: int = MAX_WORDS,
    min_chars: int = MIN_CHARS,
) -> DataFrame:
    """``docs`` without the sentences of repeated runs in ``text``, and ``n_removed_sentences``."""
    keyed = with_row_key(without(docs, "n_removed_sentences"), doc_id, text)

    def runs(hashed: Column) -> Column:
        def of_length(i: Column, length: int) -> Column:
            return F.struct(
                (F.shiftleft(i.cast("long"), PLACE_BITS) + length).alias("place"),
                F.xxhash64(*[F.get(hashed, i + k)["hash"] for k in range(length)]).alias("hash"),
            )

        size = lambda i: sum((F.get(hashed, i + k)["n"] for k in range(run)), F.lit(0))
        chosen = F.transform(
            F.sequence(F.lit(0), F.size(hashed) - run),
            lambda i: F.when(size(i) >= min_chars, of_length(i, run)).when(
                i <= F.size(hashed) - LONG_RUN, of_length(i, LONG_RUN)
            ),
        )
        return F.filter(chosen, lambda r: r.isNotNull())

    hashed = F.transform(
        sentences(F.col(text), max_words),
        lambda s: let(
            F.btrim(s, F.lit(" \n")), lambda t: F.struct(F.length(t).alias("n"), F.xxhash64(t).alias("hash"))
        ),
    )
    spans = keyed.select(
        *ROW_KEY, F.col(doc_id).alias("doc"), let(hashed, lambda h: F.when(F.size(h) >= run, runs(h))).alias("spans")
    )
    found = keyed.join(later_copies(spans), list(ROW_KEY), "left")

    def sentences_at(place: Column) -> Column:
        first = F.shiftright(place, PLACE_BITS).cast("int")
        return F.sequence(first, first + place.bitwiseAND((1 << PLACE_BITS) - 1).cast("int") - 1)

    covered = F.flatten(F.transform("__places", sentences_at))
    rest = let(
        sentences(F.col(text), max_words),
        lambda all_: let(
            F.array_except(F.sequence(F.lit(0), F.size(all_) - 1), covered),
            lambda kept: F.struct(
                F.array_join(F.transform(kept, lambda i: F.get(all_, i)), "").alias("text"),
                (F.size(all_) - F.size(kept)).alias("n"),
            ),
        ),
    )
    cleaned = found.withColumn("__rest", F.when(F.col("__places").isNotNull(), rest))
    return cleaned.select(
        *[F.coalesce("__rest.text", F.col(text)).alias(c) if c == text else F.col(f"`{c}`")
          for c in without(keyed, *ROW_KEY).columns],
        F.coalesce("__rest.n", F.lit(0)).cast("long").alias("n_removed_sentences"),
    )


def documents_without_repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text after sentences of repeated runs were removed."""
    return remove_repeated_spans(read_table(spark, data_dir, "documents").select("doc_id", "text"))
