"""Language identification with error-correcting output codes.

Every language gets a codeword of bits that differs from all others in half of its places. For each
bit, a binary classifier on hashed character n-grams says which of two groups of languages a text
looks like. The language whose codeword fits the classifiers' margins at the least loss wins; bits
that separate their groups better weigh more, so a few wrong bits are corrected. Where the next
codeword fits almost as well, the text is flagged as ambiguous.

The classifiers are log-odds of n-gram shares, so learning is one aggregation over all labelled
texts: n-gram counts per language, of a fixed size whatever the corpus.

A text in none of the learned languages fits no codeword well. How much loss is still usual is learned
from the labelled texts too, by length, since short texts tell less.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlens.llm.chunks import slices, texts_of

UNKNOWN = "und"
#: Slots that n-grams are hashed to.
SLOTS = 1 << 13
#: Most n-grams that one text adds to the counts, so that no long text outweighs the others.
MOST_PER_TEXT = 2_000
#: Steepness of the loss around a margin of zero.
STEEPNESS = 5.0
#: Most log-odds that one n-gram adds, so that a foreign passage doesn't outvote the longer rest.
MOST_EVIDENCE = 3.0
#: Below this score a prediction is flagged as ambiguous.
CLEAR_SCORE = 0.6
#: Share of the labelled texts whose loss may be above the bound for known languages...
MOST_UNUSUAL = 0.001
#: ...which is at least this share of the loss of a text that speaks for no language at all.
LEAST_BOUND = 0.25
#: N-grams from which on a text belongs to the next class of length.
LENGTHS = (0, 30, 100, 500)

#: Lower-case bytes with everything but letters as a space.
_LETTERS = bytes(b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def _ngram_slots(text: str) -> np.ndarray:
    """The slot of each run of three bytes of the text, markers for its ends included."""
    data = np.frombuffer(f" {text.lower()} ".encode().translate(_LETTERS), np.uint8).astype(np.uint32)
    runs = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
    return (runs[runs != 0x202020] * np.uint32(2654435761)) >> np.uint32(19)


def codewords(n: int) -> np.ndarray:
    """`n` rows of +1 and -1, any two of which differ in half of the places (before equal columns go)."""
    bits = max(4, n.bit_length() + 1)
    values = sorted(range(1, 1 << bits), key=lambda v: (v.bit_count(), v))[:n]
    code = np.array([[1 - 2 * ((v & place).bit_count() % 2) for place in range(1, 1 << bits)] for v in values])
    return code[:, np.abs(code.sum(0)) < n] if n > 1 else code


@dataclass
class LanguageModel:
    """Codewords and bit classifiers for the learned languages."""

    languages: list[str]
    code: np.ndarray  # language x bit, +1 or -1
    weights: np.ndarray  # slot x bit, log-odds
    typical: np.ndarray  # usual size of each bit's margin
    importance: np.ndarray  # weight of each bit in the loss, adding up to the number of languages

    def losses(self, text: str) -> tuple[np.ndarray, float]:
        """The loss of every codeword for a text, and how many n-grams it has."""
        counts = np.bincount(_ngram_slots(text), minlength=SLOTS).astype(np.float32)
        n = counts.sum()
        margins = counts @ self.weights / max(1.0, n) / self.typical
        return np.logaddexp(0, -STEEPNESS * self.code * margins) @ self.importance, n

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, score from 0 to 1, and whether the choice is ambiguous."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, True
        loss, _ = self.losses(text)
        fit = np.exp(loss.min() - loss)
        score = float(fit.max() / fit.sum())
        return self.languages[int(loss.argmin())], score, score < CLEAR_SCORE


def learn_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn from all texts with a language; rows without a text or a language don't count."""
    source = labelled.select(F.col(lang_col).cast("string"), F.col(text_col).cast("string")).dropna()

    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in slices(batches):
            for language, text in zip(batch.column(0).to_pylist(), texts_of(batch.column(1)), strict=True):
                found = np.bincount(_ngram_slots(text), minlength=SLOTS)
                total = totals.setdefault(language, np.zeros(SLOTS))
                total += found * min(1.0, MOST_PER_TEXT / max(1, found.sum()))
        for language, total in totals.items():
            seen = np.flatnonzero(total)
            columns = [pa.array([language] * len(seen), pa.string()), pa.array(seen, pa.int32()), pa.array(total[seen])]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "slot", "n"])

    counted = source.mapInArrow(count, "lang string, slot int, n double").groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counted["lang"].unique())
    counts = np.zeros((len(languages), SLOTS))
    counts[np.searchsorted(languages, counted["lang"]), counted["slot"]] = counted["n"]
    return _fit(languages, counts)


def _fit(languages: list[str], counts: np.ndarray) -> LanguageModel:
    if not languages:
        return LanguageModel([], np.zeros((0, 1)), np.zeros((SLOTS, 1)), np.ones(1), np.ones(1))
    shares = (counts + 0.5) / (counts + 0.5).sum(1, keepdims=True)
    code = codewords(len(languages))
    sides = [(code == side).T.astype(float) for side in (1, -1)]
    one, other = (side @ shares / np.maximum(1, side.sum(1, keepdims=True)) + 1e-9 for side in sides)
    weights = np.log(one / other).clip(-MOST_EVIDENCE, MOST_EVIDENCE).T
    expected = shares @ weights * code  # how far each language lies on its own side of each bit
    typical = np.maximum(expected.mean(0), 1e-6)
    apart = np.maximum(expected.min(0), 0) / typical + 0.05
    return LanguageModel(list(languages), code, weights.astype(np.float32), typical, apart / apart.sum() * max(2, len(languages)))


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: `id_col`, `lang_pred`, `score` (0 to 1) and `ambiguous`.

    A text that is null or has no letter is `und` with score 0 and flagged; repeated rows stay.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def predict(batches):
        for batch in slices(batches):
            languages, scores, ambiguous = zip(*map(model.predict, texts_of(batch.column(1))), strict=True)
            columns = [batch.column(0), pa.array(languages, pa.string()), pa.array(scores, pa.float64()), pa.array(ambiguous, pa.bool_())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "lang_pred", "score", "ambiguous"])

    schema = T.StructType([source.schema["id"]]).add("lang_pred", T.StringType()).add("score", T.DoubleType()).add("ambiguous", T.BooleanType())
    return source.mapInArrow(predict, schema).withColumnRenamed("id", id_col)


def keep_known_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The documents, all columns kept, whose text is in a language that labelled documents have.

    Texts without letters, null and empty ones go. Where no document is labelled, no language can be learned, and
    all texts with letters stay. Repeated rows and rows without an id are judged like any other.
    """
    model = learn_languages(docs, text_col, lang_col)
    text = F.col(text_col).cast("string")
    lettered = docs.where(text.rlike(r"\p{L}"))
    if not model.languages:
        return lettered

    @F.arrow_udf("struct<length:int,loss:double>")
    def fit(texts: pa.Array) -> pa.Array:
        found = [model.losses(value.as_py() or "") for value in texts]
        lengths = np.searchsorted(LENGTHS, [n for _, n in found], side="right").astype(np.int32)
        return pa.StructArray.from_arrays([pa.array(lengths), pa.array([float(loss.min()) for loss, _ in found])], ["length", "loss"])

    labelled = lettered.where(F.col(lang_col).isNotNull()).select(fit(text).alias("fit"))
    usual = labelled.groupBy("fit.length").agg(F.percentile_approx("fit.loss", 1 - MOST_UNUSUAL, 10_000)).collect()
    least = LEAST_BOUND * float(np.log(2) * model.importance.sum())
    bounds = F.array(*(F.lit(max(least, dict(usual).get(length, 0.0))) for length in range(len(LENGTHS) + 1)))
    return lettered.withColumn("__fit", fit(text)).where(F.col("__fit.loss") <= F.get(bounds, F.col("__fit.length"))).drop("__fit")
