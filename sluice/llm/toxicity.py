"""Toxicity scores from a weighted lexicon that is learned from labels.

The lexicon holds word starts and whole words. An Aho-Corasick automaton finds them in texts
whose look-alike letters, accents and digits for letters are folded. The
weights found, less those inside exception phrases, are divided by the text's length, and a logistic
curve fitted on the labelled rows turns that into a score from 0 to 1."""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import broadcast_if_small
from ..sources.tables import materialize, read_table

TOXIC_SCORE = 0.7
STARTS = (4, 5, 6)  # letters of a word start; every word also counts whole, with its end
# Evidence (likelihood ratio) a word start needs, so that chance does not make an entry
LEAST_EVIDENCE = 18.0
# About so many labelled rows, chosen by a hash of their ids, are learned from; their ids are
# sent to the documents, so that no text is shuffled to find its label
LABELLED_ROWS = 200_000
# The two numbers of the score curve are fitted on about so many labelled rows
CURVE_ROWS = 20_000
# What a task holds at a time: texts, and word starts not yet handed on
TEXTS_AT_ONCE = 500
STARTS_AT_ONCE = 200_000
# Harmless phrases that hold a word the lexicon may know
EXCEPTIONS = ("trash can", "trash bin", "clown fish", "idiot proof", "pathetic fallacy")
# Cyrillic and Greek letters that look like Latin ones
LOOKALIKES = {
    "а": "a", "в": "b", "е": "e", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c", "т": "t", "у": "y", "х": "x", "ѕ": "s", "і": "i", "ј": "j",
    "α": "a", "β": "b", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x",
}
DIGITS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}


class _Folding(dict):
    """Code point to folded text, worked out when a character first occurs."""

    def __missing__(self, code: int) -> str:
        c = chr(code)
        base = "".join(x for x in unicodedata.normalize("NFKD", c).lower() if not unicodedata.combining(x))
        out = "".join(LOOKALIKES.get(x, DIGITS.get(x, x)) for x in base)
        self[code] = out = "".join(x if x.isalpha() else " " for x in out) if out else ""
        return out


FOLDING = _Folding()


def fold(text: str) -> str:
    """Lower-case letters of one look in words parted by spaces; a space leads."""
    return " " + text.translate(FOLDING) + " "


def _starts(word: str) -> set[str]:
    padded = f" {word} "
    return {padded, *(padded[: n + 1] for n in STARTS if n < len(padded))}


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in batches of at most TEXTS_AT_ONCE."""
    for batch in batches:
        for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
            yield batch.slice(at, TEXTS_AT_ONCE)


def _evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word starts of labelled texts: in toxic ones with the word before, in
    others the number of texts."""
    clean, toxic = Counter(), Counter()

    def counted() -> pa.RecordBatch:
        starts = [s for s, _ in toxic] + list(clean)
        before = pa.array([b for _, b in toxic] + [None] * len(clean), pa.int64())
        n = pa.array([*toxic.values(), *clean.values()], pa.float64())
        return pa.RecordBatch.from_arrays([pa.array(starts, pa.string()), before, n], ["start", "before", "n"])

    for part in _parts(batches):
        for text, label in zip(part["text"].to_pylist(), part["toxic"].to_pylist()):
            words = fold(text or "").split()
            if label:
                pairs = {(s, hash_of(before)) for before, w in zip(["", *words], words) for s in _starts(w)}
                often = Counter(s for s, _ in pairs)
                for pair in pairs:  # a text counts once for each word start
                    toxic[pair] += 1 / often[pair[0]]
            else:
                clean.update({s for w in set(words) for s in _starts(w)})
            if len(clean) + len(toxic) > STARTS_AT_ONCE:
                yield counted()
                clean.clear()
                toxic.clear()
    yield counted()


def hash_of(word: str) -> int:
    """A number for the whole word that is the same in every process."""
    return xxhash.xxh3_64_intdigest(word) >> 1


@dataclass(frozen=True)
class Lexicon:
    """Weights of word starts (a space leads each) and whole words (a space also ends each;
    0 for clean words whose start has a weight), phrases that count nothing,
    and the logistic curve over the logarithm of weight per word."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    slope: float = 2.0
    middle: float = -3.0

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for start, weight in self.weights.items():
            found.add_word(start, (len(start), weight))
        for phrase in self.exceptions:
            folded = fold(phrase)
            found.add_word(folded, (len(folded), None))
        found.add_word("\0", (1, 0.0))  # an automaton needs an entry
        found.make_automaton()
        return found

    def density(self, automaton: ahocorasick.Automaton, text: str) -> float:
        """Weight per word. Each word counts with its heaviest entry, clean ones and words in
        an exception phrase count nothing."""
        folded = re.sub(" +", " ", fold(text))
        words, free = {}, []
        for end, (length, weight) in automaton.iter(folded):
            at = end - length + 1
            if weight is None:
                free.append((at, end))
            else:  # a whole word comes after its starts
                words[at] = weight and max(weight, words.get(at, 0.0))
        total = sum(w for at, w in words.items() if not any(a <= at < b for a, b in free))
        return total / max(folded.count(" ") - 1, 1)

    def scores(self, densities: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.slope * (np.log(densities + 1e-4) - self.middle)))


def _densities(lexicon: Lexicon, texts: pa.Array, automaton: ahocorasick.Automaton) -> np.ndarray:
    return np.array([lexicon.density(automaton, t) if t else 0.0 for t in texts.to_pylist()], float)


def _fitted_curve(density: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and middle of a logistic curve, by damped Newton steps with a weak
    prior that keeps separable classes finite."""
    x = np.column_stack([np.log(density + 1e-4) + 4, np.ones(len(density))])
    prior, w = np.array([0.02, 0.02]), np.array([1.0, 0.0])

    def loss(w):
        return np.logaddexp(0, np.where(toxic > 0, -1, 1) * (x @ w)).sum() + (prior * w * w).sum() / 2

    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -500, 500)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(prior), x.T @ (p - toxic) + prior * w)
        while loss(w - step) > loss(w) and abs(step).max() > 1e-9:
            step = step / 2
        w = w - step
        if abs(step).max() < 1e-6:
            break
    slope = max(w[0], 0.1)
    return float(slope), float(-w[1] / slope - 4)


def learn_lexicon(labelled: DataFrame, exceptions: tuple[str, ...] = EXCEPTIONS) -> Lexicon:
    """A lexicon from ``text`` and ``toxic`` (0 or 1; rows with null are left out).

    A toxic text counts for a word start by how varied the words before it are:
    copies of one text repeat the same ones and so count once. Without toxic rows the
    lexicon is empty and every text scores low."""
    rows = materialize(labelled.where("toxic IS NOT NULL").select("text", "toxic"), "labelled_texts")
    classes = {bool(r["toxic"]): r["count"] for r in rows.groupBy("toxic").count().collect()}
    n_toxic, n_clean = classes.get(True, 0), classes.get(False, 0)
    if not n_toxic or not n_clean:
        return Lexicon({}, exceptions)
    found = rows.mapInArrow(_evidence, "start string, before long, n double").groupBy("start", "before").agg(F.sum("n").alias("n"))
    n = F.when(F.col("before").isNotNull(), F.col("n")).otherwise(0.0)
    found = found.groupBy("start").agg(F.sum(n).alias("seen"), F.sum(n * n).alias("squares"), F.sum(F.when(F.col("before").isNull(), F.col("n"))).alias("clean"))
    varied = F.when(F.col("seen") > 0, F.least("seen", F.col("seen") * F.col("seen") / F.col("squares"))).otherwise(0.0)
    found = materialize(found.select("start", varied.alias("toxic"), F.coalesce("clean", F.lit(0.0)).alias("clean")), "word_start_counts")
    share = n_toxic / (n_toxic + n_clean)
    both = F.col("toxic") + F.col("clean")
    evidence = 2 * (F.col("toxic") * F.log(F.col("toxic") / (both * share)) + F.when(F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / (both * (1 - share)))).otherwise(0))
    weight = F.log((F.col("toxic") + 0.5) / (n_toxic + 1)) - F.log((F.col("clean") + 0.5) / (n_clean + 1))
    entries = found.where("toxic > 0").where((evidence >= LEAST_EVIDENCE) & (weight > 2)).select("start", weight.alias("weight"))
    weights = {r["start"]: r["weight"] for r in entries.collect()}  # each stands in several of the labelled texts, whose number is bounded
    # whole words at least as common in clean texts, though they share a start with toxic ones
    begins = F.explode(F.array(*[F.substring("start", 1, n + 1) for n in STARTS]))
    whole = found.where(F.col("start").endswith(" ") & (weight <= 0)).select("start", "clean", begins.alias("begins"))
    whole = whole.join(entries.select(F.col("start").alias("begins")), "begins", "left_semi").select("start").distinct()
    lexicon = Lexicon({r["start"]: 0.0 for r in whole.collect()} | weights, exceptions)

    def density(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for batch in _parts(batches):
            yield pa.RecordBatch.from_arrays([pa.array(_densities(lexicon, batch["text"], automaton)), batch["toxic"].cast(pa.int32())], ["density", "toxic"])

    chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < 1_000_000 * CURVE_ROWS / (n_toxic + n_clean))
    seen = chosen.mapInArrow(density, "density double, toxic int").toPandas()
    slope, middle = _fitted_curve(seen["density"].to_numpy(), seen["toxic"].to_numpy())
    return Lexicon(lexicon.weights, exceptions, slope, middle)


def score_toxicity(docs: DataFrame, lexicon: Lexicon, text_col: str = "text") -> DataFrame:
    """``row`` (the columns of ``docs``) and ``score`` from 0 to 1. Nothing but the whole
    text enters a score; null and empty texts get the lowest one."""
    sent = docs.sparkSession.sparkContext.broadcast(lexicon)  # as large as the vocabulary of LABELLED_ROWS texts at most
    place = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = sent.value.automaton()
        for batch in _parts(batches):
            texts = batch["row"].field(place)
            scores = sent.value.scores(_densities(sent.value, texts, automaton))
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(scores)], ["row", "score"])

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    return rows.mapInArrow(run, f"row {docs.schema.simpleString()}, score double")


def is_held_out():
    """A third of the ids, kept out of learning to measure scores on."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def learned_from(docs: DataFrame, labels: DataFrame, most_rows: int = LABELLED_ROWS) -> Lexicon:
    """The lexicon of the labelled documents that are not held out: all of them,
    or about ``most_rows`` where there are more."""
    labels = labels.where(~is_held_out() & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    share = most_rows / max(labels.count(), 1)
    chosen = broadcast_if_small(labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < 1_000_000 * share))
    return learn_lexicon(docs.select("doc_id", "text").join(chosen, "doc_id").select("text", "toxic"))


def without_toxic(docs: DataFrame, labels: DataFrame, limit: float = TOXIC_SCORE) -> DataFrame:
    """``docs`` without the documents that score ``limit`` or more."""
    return score_toxicity(docs, learned_from(docs, labels)).where(F.col("score") < limit).select("row.*")


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    scores = score_toxicity(docs, learned_from(docs, read_table(spark, source_dir, "labels"))).select("row.doc_id", "score")
    return scores.select("doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))
