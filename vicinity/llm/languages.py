"""Language identification with interpolated Kneser-Ney character models.

Every language has a model of four-letter sequences, smoothed by interpolation
with ever shorter ones.  The sequences of all languages stand in sorted arrays
of their 32-bit hashes, next to the logarithm of their probability in each
language.  A text belongs to the language whose model needs the fewest bits a
character (the lowest cross-entropy), and is rejected where even that model
does not know it.

Texts are reduced to lower-case letters first, with one mark between words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vicinity.llm.samples import held_out
from vicinity.session import cut_lineage, ship_package

UNKNOWN = "und"
ORDER = 4
#: How fast confidence may rise with the lead over other languages.
SLOPES = np.geomspace(0.01, 10, 61)
#: Characters whose sequences a task holds at a time, but for a longer text.
GATHERED = 1 << 20
#: Deviations by which the cross-entropy of a text may exceed the limit, as short
#: texts vary more.
TOLERANCE = 3.0

PREDICTION_SCHEMA = "lang_pred string, score double, cross_entropy double, known boolean"


def _letter_table() -> np.ndarray:
    """For every code point its symbol: 0 for all but letters, which share 1 to 255."""
    table = np.zeros(0x110000, np.uint32)
    letters = np.array([c for c in range(0x110000) if chr(c).isalpha()], np.uint32)
    # Latin letters with and without accents have symbols of their own.
    table[letters] = np.where(letters < 0x180, letters % 223, letters * 2654435761 % 223) + 1
    return table


_TABLES: list[np.ndarray] = []


def symbols(text: str) -> np.ndarray:
    """The symbols of a text, from one mark before its first word to one after its last."""
    if not _TABLES:
        _TABLES.append(_letter_table())
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), "<u4")
    found = np.zeros(len(points) + 2, np.uint32)
    found[1:-1] = _TABLES[0][points]
    keep = found != 0
    keep[1:] |= found[:-1] != 0
    keep[0] = True
    return found[keep]


def sequences(found: np.ndarray) -> np.ndarray:
    """The hash of the ``ORDER`` symbols up to each position but the first mark."""
    padded = np.concatenate([np.zeros(ORDER - 2, np.uint32), found])
    codes = padded[: len(found) - 1].copy()
    for place in range(1, ORDER):
        codes <<= np.uint32(8)
        codes |= padded[place : place + len(found) - 1]
    return codes


def count_sequences(texts: DataFrame) -> DataFrame:
    """How often each sequence occurs in each language: ``lang``, ``code`` and ``n``."""
    ship_package(texts.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: dict[str, list[np.ndarray]] = {}
        sizes: dict[str, int] = {}

        def summed(lang: str) -> pd.DataFrame:
            codes, n = np.unique(np.concatenate(waiting.pop(lang)), return_counts=True)
            sizes[lang] = 0
            return pd.DataFrame({"lang": lang, "code": codes.astype(np.int64), "n": n})

        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"], strict=True):
                codes = sequences(symbols(text))
                waiting.setdefault(lang, []).append(codes)
                sizes[lang] = sizes.get(lang, 0) + len(codes)
                if sizes[lang] > GATHERED:
                    yield summed(lang)
        for lang in list(waiting):
            yield summed(lang)

    found = texts.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text")
    counted = found.mapInPandas(run, "lang string, code long, n long")
    return counted.groupBy("lang", "code").agg(F.sum("n").alias("n"))


@dataclass
class Level:
    """The sequences of one length in all languages.

    ``codes`` is sorted; ``chance`` has a row for each of them and a column for
    each language.  ``contexts`` and ``backoff`` likewise say which share of the
    chance a context leaves to shorter sequences.
    """

    codes: np.ndarray
    chance: np.ndarray
    contexts: np.ndarray
    backoff: np.ndarray


def _find(codes: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of ``wanted`` in the sorted ``codes``, and which of them are there."""
    if not len(codes):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(codes, wanted), len(codes) - 1)
    return at, codes[at] == wanted


class LanguageModels:
    """Models of several languages, queried together."""

    def __init__(self, languages: list[str]) -> None:
        self.languages = languages
        self.levels: list[Level] = []
        #: By language: the cross-entropy above which texts are rejected, and the
        #: deviation of a single character from the mean.
        self.limit = np.full(len(languages), np.log(256))
        self.deviation = np.zeros(len(languages))
        #: How fast confidence rises with the lead over other languages.
        self.slope = 1.0

    def add_level(self, counts: pd.DataFrame) -> None:
        """Add the next longer sequences: columns lang, code, n, whole and discount.

        ``whole`` is the count of the context with all that follows it.
        """
        of = {lang: i for i, lang in enumerate(self.languages)}
        lang = counts["lang"].map(of).to_numpy(np.int64)
        code = counts["code"].to_numpy(np.uint32)
        own = (counts["n"] - counts["discount"]).clip(lower=0) / counts["whole"]
        codes, at = np.unique(code, return_inverse=True)
        chance = np.zeros((len(codes), len(of)))
        chance[at, lang] = own
        contexts, place = np.unique(code >> np.uint32(8), return_inverse=True)
        left = np.ones((len(contexts), len(of)))
        np.subtract.at(left, (place, lang), own.to_numpy())
        left = left.clip(1e-6, 1)
        at, _ = _find(contexts, codes >> np.uint32(8))
        chance += left[at] * np.exp(self._shorter(codes))
        self.levels.append(
            Level(codes, np.log(chance).astype(np.float32), contexts, np.log(left).astype(np.float32))
        )

    def _shorter(self, codes: np.ndarray) -> np.ndarray:
        """Log chances by the levels there are, from the last symbols of each code."""
        mask = np.uint32((1 << 8 * len(self.levels)) - 1)
        return self._chances(codes & mask, len(self.levels))

    def _chances(self, codes: np.ndarray, length: int) -> np.ndarray:
        if not length:  # every symbol alike
            return np.full((len(codes), len(self.languages)), -np.log(256), np.float32)
        level = self.levels[length - 1]
        at, held = _find(level.codes, codes)
        if held.all():
            return level.chance[at]
        out = np.empty((len(codes), len(self.languages)), np.float32)
        out[held] = level.chance[at[held]]
        rest = codes[~held]
        mask = np.uint32((1 << 8 * (length - 1)) - 1)
        found = self._chances(rest & mask, length - 1)
        at, known = _find(level.contexts, rest >> np.uint32(8))
        found[known] += level.backoff[at[known]]
        out[~held] = found
        return out

    def cross_entropy(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Nats a character of each text in each language, and each text's length.

        Texts without letters have length 0 and no cross-entropy.
        """
        parts, first, characters = [], 0, 0
        for at, text in enumerate(texts):
            characters += len(text or "")
            if characters > GATHERED:
                parts.append(self._cross_entropy(texts[first : at + 1]))
                first, characters = at + 1, 0
        parts.append(self._cross_entropy(texts[first:]))
        return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])

    def _cross_entropy(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        codes, times, sizes = [np.empty(0, np.uint32)], [np.empty(0, np.int64)], []
        for text in texts:
            found = symbols(text or "")
            every = sequences(found) if len(found) > 1 else found[:0]
            distinct, n = np.unique(every, return_counts=True)
            codes.append(distinct)
            times.append(n)
            sizes.append(len(every))
        starts = np.concatenate([[0], np.cumsum([len(c) for c in codes[1:]])]).astype(np.int64)
        sizes = np.array(sizes, np.int64)
        out = np.full((len(texts), len(self.languages)), np.nan)
        some = np.flatnonzero(sizes)
        if len(some):
            chances = self._chances(np.concatenate(codes), len(self.levels)).astype(np.float64)
            chances *= np.concatenate(times)[:, None]
            out[some] = -np.add.reduceat(chances, starts[some]) / sizes[some, None]
        return out, sizes

    def limit_to(self, letters: pd.DataFrame) -> None:
        """Reject texts that a model knows no better than letters drawn one by one.

        ``letters`` counts every symbol of a language: lang, symbol and n.
        """
        for i, lang in enumerate(self.languages):
            share = letters.loc[letters["lang"] == lang, "n"].to_numpy(np.float64)
            share /= share.sum()
            self.limit[i] = -(share * np.log(share)).sum()

    def calibrate(self, away: dict[str, float], losses: list[float | None]) -> None:
        """Set deviations and confidence by what labelled texts show.

        ``away`` has the median deviation of a character in each language, and
        ``losses`` the mean log loss with each of ``SLOPES``, None if nothing is known.
        """
        for i, lang in enumerate(self.languages):
            self.deviation[i] = 1.5 * away.get(lang, 0.0)
        varied = self.deviation > 0
        if varied.any():  # a single text says nothing about how texts vary
            self.deviation[~varied] = np.median(self.deviation[varied])
        if None not in losses:
            self.slope = float(SLOPES[int(np.argmin(np.array(losses) + 1e-3 * SLOPES))])

    def predict(self, texts: list[str | None]) -> pd.DataFrame:
        """The columns of ``PREDICTION_SCHEMA`` for each text.

        ``score`` is the calibrated chance that the language is right among those
        learned; ``known`` is false for texts to reject.
        """
        if not self.languages:
            count = len(texts)
            return pd.DataFrame(
                {
                    "lang_pred": [UNKNOWN] * count,
                    "score": 0.0,
                    "cross_entropy": np.nan,
                    "known": False,
                }
            )
        bits, sizes = self.cross_entropy(texts)
        some = sizes > 0
        best = np.where(some, np.argmin(np.where(some[:, None], bits, 0), axis=1), 0)
        lowest = bits[np.arange(len(texts)), best]
        lead = (bits - lowest[:, None]) * np.sqrt(sizes)[:, None]
        score = 1 / np.exp(-self.slope * np.where(some[:, None], lead, 0)).sum(axis=1)
        allowed = TOLERANCE * self.deviation[best] / np.sqrt(np.maximum(sizes, 1))
        names = np.array([*self.languages, UNKNOWN], object)
        return pd.DataFrame(
            {
                "lang_pred": names[np.where(some, best, -1)],
                "score": np.where(some, score, 0.0),
                "cross_entropy": lowest,
                "known": some & (np.where(some, lowest, 0) <= self.limit[best] + allowed),
            }
        )


def train_models(texts: DataFrame) -> LanguageModels:
    """Models of all languages in ``lang``, from every ``text``; rows with a null do not count.

    Every sequence is kept, however rare, so what reaches the driver grows with the
    different sequences of the texts, not with their length.
    """
    counts = cut_lineage(count_sequences(texts))
    languages = sorted(r["lang"] for r in counts.select("lang").distinct().collect())
    models = LanguageModels(languages)
    levels = [counts]
    for length in range(ORDER - 1, 0, -1):
        # Shorter sequences count by the different symbols that come before them.
        shorter = F.col("code").bitwiseAND((1 << 8 * length) - 1).alias("code")
        levels.append(levels[-1].groupBy("lang", shorter).agg(F.count(F.lit(1)).alias("n")))
    for level in reversed(levels):
        totals = level.groupBy("lang").agg(
            F.expr("count_if(n = 1)").alias("_once"),
            F.expr("count_if(n = 2)").alias("_twice"),
        )
        contexts = level.groupBy("lang", F.shiftright("code", 8).alias("_context")).agg(
            F.sum("n").alias("whole")
        )
        kept = (
            level.join(F.broadcast(totals), "lang")  # a row for each language
            .withColumn("_context", F.shiftright("code", 8))
            .join(contexts, ["lang", "_context"])
            .selectExpr(
                "lang",
                "code",
                "n",
                "whole",
                "greatest(0.1D, coalesce(_once / nullif(_once + 2 * _twice, 0), 0.5D)) AS discount",
            )
        )
        models.add_level(kept.toArrow().to_pandas())
    symbol = F.col("code").bitwiseAND(255).alias("symbol")
    models.limit_to(counts.groupBy("lang", symbol).agg(F.sum("n").alias("n")).toPandas())
    return models


def calibrate_models(models: LanguageModels, texts: DataFrame) -> None:
    """Calibrate on all ``texts`` with a language; a row for each language reaches the driver."""
    if not models.languages:
        return
    ship_package(texts.sparkSession)
    shared = texts.sparkSession.sparkContext.broadcast(models)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        of = {lang: i for i, lang in enumerate(shared.value.languages)}
        for batch in batches:
            bits, sizes = shared.value.cross_entropy(list(batch["text"]))
            at = np.arange(len(batch)), batch["lang"].map(of).to_numpy(np.int64)
            own = bits[at]
            bits[at] = np.inf
            lead = (bits.min(axis=1) - own) * np.sqrt(sizes)
            yield pd.DataFrame({"lang": batch["lang"], "size": sizes, "own": own, "lead": lead})

    labelled = texts.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text")
    measured = labelled.mapInPandas(run, "lang string, size long, own double, lead double")
    measured = cut_lineage(measured.where("size > 0"))
    means = measured.groupBy("lang").agg((F.sum(F.col("own") * F.col("size")) / F.sum("size")).alias("mean"))
    away = F.abs(F.col("own") - F.col("mean")) * F.sqrt("size")
    medians = (
        measured.join(F.broadcast(means), "lang")  # a row for each language
        .groupBy("lang")
        .agg(F.percentile_approx(away, 0.5).alias("away"))
    )
    # log(1 + exp(-x)), which does not overflow in this form.
    losses = [
        F.avg(F.greatest(-x, F.lit(0.0)) + F.log1p(F.exp(-F.abs(x)))) for x in (F.col("lead") * float(s) for s in SLOPES)
    ]
    compared = measured.where(F.col("lead") < F.lit(np.inf))  # with one language there is no lead
    models.calibrate(
        {r["lang"]: r["away"] for r in medians.collect()}, compared.agg(F.array(*losses).alias("losses")).first()["losses"]
    )


def identify(documents: DataFrame, models: LanguageModels) -> DataFrame:
    """``documents`` with a struct ``language`` of the fields in ``PREDICTION_SCHEMA``.

    Null texts and texts without letters are ``und``, with score 0.  Only ``text``
    is read; a column named language is replaced.
    """
    ship_package(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(models)

    @F.pandas_udf(PREDICTION_SCHEMA)
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield shared.value.predict(texts.where(texts.notna(), None).tolist())

    return documents.withColumn("language", predict("text"))


def learn_languages(documents: DataFrame) -> LanguageModels:
    """Models trained and calibrated on all ``documents``."""
    models = train_models(documents)
    calibrate_models(models, documents)
    return models


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every row of ``documents``, learned from those not held out."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    found = identify(documents.select("doc_id", "text"), learn_languages(documents.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "language.*")
