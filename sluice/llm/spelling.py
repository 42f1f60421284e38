"""Groups of spelling variants among the words of a corpus.

Two words are near if one inserted, deleted or replaced character turns one into
the other. The shorter word contributes its two halves, the other one all its
parts of that width with their positions. One edit leaves one of the halves whole and
moves it by one place at most, so near words always meet in a join on part
and position, and only words that meet are compared in full."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import materialize
from .lines import LOWER, UPPER

LETTERS = r"[A-Za-zÀ-ÿ]+"
MIN_CHARS = 6
MIN_COUNT = 5
TIMES = 5  # a form is at least so many times as frequent as its variant


def letter_runs(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``word`` for every run of Latin letters in the texts, A-Z lower-cased. Null
    and empty texts have none."""
    run = F.col("run")
    words = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("run"))
    # translate is slow, and most words have no capitals
    return words.select("doc_id", F.when(F.lower(run) == run, run).otherwise(F.translate(run, UPPER, LOWER)).alias("word"))


def word_counts(words: DataFrame, min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and ``n``, its number of rows, of words that are long and frequent enough."""
    return words.where(F.char_length("word") >= min_chars).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def near_words(counts: DataFrame) -> DataFrame:
    """``word``, ``n``, ``other`` and ``other_n`` for every two words one edit apart, in both directions.
    ``counts`` has each word once, of two characters or more."""
    sized = counts.select("word", "n", F.char_length("word").alias("chars"))
    half = F.floor(F.col("chars") / 2).cast("int")
    halves = [F.struct(F.substring("word", start, half).alias("part"), (start - 1 + shift).alias("at"), F.lit(shift).alias("shift")) for start in (F.lit(1), half + 1) for shift in (0, 1)]
    short = sized.select("word", "n", "chars", F.inline(F.array(*halves)))

    widths = F.array_distinct(F.array(F.floor((F.col("chars") - 1) / 2).cast("int"), half))
    long = sized.withColumn("width", F.explode(widths)).where("width > 0")
    long = long.withColumn("at", F.explode(F.sequence(F.lit(0), F.col("chars") - F.col("width"))))
    long = long.select(F.col("word").alias("other"), F.col("n").alias("other_n"), F.col("chars").alias("other_chars"), F.substring("word", F.col("at") + 1, F.col("width")).alias("part"), "at")

    longer = F.col("other_chars") == F.col("chars") + 1
    replaced = (F.col("other_chars") == F.col("chars")) & (F.col("shift") == 0) & (F.col("word") < F.col("other"))
    met = short.join(long, ["part", "at"]).where((longer | replaced) & (F.levenshtein("word", "other", 1) == 1))
    pairs = materialize(met.select("word", "n", "other", "other_n").distinct(), "near_words")
    return pairs.union(pairs.select("other", "other_n", "word", "n"))


def _roots(links: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of the chain of forms that starts at the word. Each round doubles the
    steps taken. Forms are ever more frequent, so chains have no loops and few steps."""
    roots = materialize(links.select("word", F.col("form").alias("root")), "word_roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = materialize(roots.join(further, "root", "left"), "word_roots")
        if moved.where("next IS NOT NULL").isEmpty():
            return roots
        roots = moved.select("word", F.coalesce("next", "root").alias("root"))


def spelling_forms(counts: DataFrame, times: int = TIMES) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` of every word of ``counts``. A word's form is its most
    frequent near word (of equals the first in code-point order), if that is ``times`` as frequent; its root is where forms
    lead to in the end, the word itself if it has none."""
    near = near_words(counts).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("other_n"), F.col("other"))).alias("best"))
    best = near.select("word", "n_near", F.col("best.other").alias("form"), (-F.col("best.col1")).alias("form_n"))
    found = counts.join(best, "word", "left")
    is_form = F.col("form_n") >= F.col("n") * times
    found = found.select(
        "word", F.when(is_form, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("form_n")).alias("form_n")
    )
    found = materialize(found, "word_forms")
    roots = _roots(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
