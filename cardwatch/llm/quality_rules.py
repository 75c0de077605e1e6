"""Quality rules kept as a ledger: measure once, store failure bits, decide later.

``quality_ledger`` measures every text and evaluates every rule once.  The
outcome is one bit per rule in ``failure_bits`` beside the measurements, so a
policy is only a bit mask: ``apply_policy`` decides what stays under any
version, and ``rule_ablation`` reports what each rule removes alone, without
touching a text again.  Everything is built from Spark's own functions.

A null text counts as an empty one: it has no words and fails ``few_words``.
Columns of the input that carry the name of an added column are replaced.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.columns import let, read_table, without, words_of

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals")

# A rule is true where a text fails it.  Its place in this order is its bit,
# so new rules go to the end.
RULES: dict[str, str] = {
    "few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "n_words > 0 and 5 * n_symbols > n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "odd_word_length": "word_chars < 2 * n_words or word_chars > 20 * n_words",
    "mostly_capitals": "100 * n_capitals > 50 * word_chars",
}
BASE_RULES = ("few_words", "repeated_phrases")

# Versioned policies: the rules that a kept text must pass.
POLICIES: dict[int, tuple[str, ...]] = {1: BASE_RULES, 2: tuple(RULES)}


def _repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur at least twice in the text.

    Most texts repeat no window, which a distinct count of the window hashes
    shows.  In the others each hash is packed with its position into one long,
    so a plain sort puts equal windows side by side, and equal neighbours are
    confirmed word by word.
    """

    def starts(w: Column, hashes: Column, bits: Column) -> Column:
        places = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1
        place = lambda key: key.bitwiseAND(places).cast("int")
        keys = F.transform(hashes, lambda h, i: F.call_function("shiftleft", h, bits).bitwiseOR(i.cast("long")))

        def same(a: Column, b: Column) -> Column:
            high = F.call_function("shiftrightunsigned", a.bitwiseXOR(b), bits) == 0
            equal = [F.get(w, place(a) + k) == F.get(w, place(b) + k) for k in range(3)]
            return F.coalesce(high & equal[0] & equal[1] & equal[2], F.lit(False))

        repeated = let(
            F.sort_array(keys),
            lambda s: F.filter(s, lambda key, i: same(key, F.get(s, i - 1)) | same(key, F.get(s, i + 1))),
        )
        return F.sort_array(F.transform(repeated, place))

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - p, F.lit(3))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def count(w: Column) -> Column:
        hashes = F.transform(
            F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2))
        )
        return let(
            hashes,
            lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(
                let(starts(w, h, F.length(F.bin(F.size(h)))), covered)
            ),
        )

    return let(words, lambda w: F.when(F.size(w) < 4, F.lit(0)).otherwise(count(w)))


def _count_of(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, characters, ""))


def measurements(text: Column) -> Column:
    """Struct of every measurement of one text, each a long."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    of_words = let(
        words_of(text),
        lambda w: F.struct(
            F.size(w).alias("n_words"),
            F.length(F.array_join(w, "")).alias("word_chars"),
            _repeated_words(w).alias("n_repeat_words"),
        ),
    )
    of_lines = let(
        lines, lambda x: F.struct(F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup"))
    )
    return let(
        F.struct(of_words.alias("w"), of_lines.alias("l")),
        lambda m: F.struct(
            m["w"]["n_words"].cast("long").alias("n_words"),
            m["w"]["word_chars"].cast("long").alias("word_chars"),
            _count_of(text, r"[#*$%&|<>]+").cast("long").alias("n_symbols"),
            m["l"]["n_dup"].cast("long").alias("n_dup_lines"),
            m["w"]["n_repeat_words"].cast("long").alias("n_repeat_words"),
            m["l"]["n_lines"].cast("long").alias("n_lines"),
            _count_of(text, "[A-Z]+").cast("long").alias("n_capitals"),
        ),
    )


def quality_ledger(docs: DataFrame, text: str = "text", rules: Mapping[str, str] = RULES) -> DataFrame:
    """``docs`` with the measurements of each text and ``failure_bits``, one bit per rule."""
    if len(rules) > 62:
        raise ValueError("a ledger holds at most 62 rules")
    measured = docs.withColumn("__measured", F.explode(F.array(measurements(F.col(text)))))
    kept = without(measured, "__measured", "failure_bits", *MEASURES)
    ledger = measured.select(*[F.col(f"`{c}`") for c in kept.columns], *[F.col(f"__measured.{m}") for m in MEASURES])
    bits = F.lit(0).cast("long")
    for place, failed in enumerate(rules.values()):
        bits = bits.bitwiseOR(F.when(F.expr(failed), F.lit(1 << place).cast("long")).otherwise(F.lit(0).cast("long")))
    return ledger.withColumn("failure_bits", bits)


def mask_of(names: Sequence[str], rules: Mapping[str, str] = RULES) -> int:
    """The bit mask of some rules."""
    places = {name: place for place, name in enumerate(rules)}
    return sum(1 << places[name] for name in names)


def passes(names: Sequence[str], rules: Mapping[str, str] = RULES) -> Column:
    """Whether a ledger row fails none of the named rules."""
    return F.col("failure_bits").bitwiseAND(F.lit(mask_of(names, rules)).cast("long")) == 0


def apply_policy(ledger: DataFrame, version: int = 2) -> DataFrame:
    """``ledger`` with ``kept``: whether the text passes the policy of that version."""
    return ledger.withColumn("kept", passes(POLICIES[version]))


def rule_ablation(ledger: DataFrame, version: int = 2, rules: Mapping[str, str] = RULES) -> DataFrame:
    """Per rule of a policy: texts that fail it, and texts that only it removes.

    The ledger is first counted per distinct ``failure_bits`` value, so the
    rules are compared over a handful of rows.
    """
    mask = F.lit(mask_of(POLICIES[version], rules)).cast("long")
    patterns = ledger.groupBy(F.col("failure_bits").bitwiseAND(mask).alias("bits")).agg(F.count(F.lit(1)).alias("n"))
    each = F.array(*[
        F.struct(F.lit(name).alias("rule"), F.lit(mask_of([name], rules)).cast("long").alias("bit"))
        for name in POLICIES[version]
    ])
    failed = patterns.select("bits", "n", F.inline(each))
    count = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0).cast("long"))
    return failed.groupBy("rule").agg(
        count(F.col("bits").bitwiseAND(F.col("bit")) != 0).alias("n_failed"),
        count(F.col("bits") == F.col("bit")).alias("n_removed_by_it_alone"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's measurements, failure bits and verdict under the current policy."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    ledger = apply_policy(quality_ledger(docs))
    return ledger.select("doc_id", *MEASURES, "failure_bits", (~passes(BASE_RULES)).alias("base_failed"), "kept")
