"""Toxicity scores from weak supervision.

Many simple voters look at a text: lexicon voters fire when enough of its words
begin with a stem, pattern voters on shouting, runs of exclamation marks and the
like.  The stems are found in labelled texts.  A generative label model
estimates how often each voter fires on toxic and on clean texts and how voters
go together, and turns votes into a probability for every text, labelled or not;
a given label is one more, fallible, witness.  A linear classifier learns these
probabilities from which stems occur and at which rates, and scores all texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vicinity.llm.samples import drawn, held_out
from vicinity.session import cut_lineage, ship_package

#: Labelled documents that the voters and the classifier learn from, about.
LABELLED_DOCUMENTS = 12_000
#: Documents that the label model looks for unlabelled ones in, about.
OTHER_DOCUMENTS = 12_000
#: Stems that vote and that the classifier weighs, at most: those with most evidence.
#: The time to fit them grows with the square of their number.
FEATURES = 300
STEM_LETTERS = range(4, 8)
#: A stem has to be this telling: by chance less than one in e^12 would be.
LEAST_GAIN = 12
#: A lexicon voter fires at one of these rates of its stem, counted as if the text
#: had some more words, so that one word in a short text says little.
RATES = (0.0, 0.004, 0.008)
MORE_WORDS = 100

PATTERN_VOTERS = {
    "shouting": r"(?:\b[^\W\d_a-z]{3,}\b\W+){4}",
    "exclamations": r"!{2,}",
    "drawn-out letters": r"([^\W\d_])\1{3,}",
}

_WORD = re.compile(r"\w+")


class Stems:
    """Counts given beginnings of words, and whole words, in texts."""

    def __init__(self, stems: list[str]) -> None:
        self.stems = stems
        self._at = {stem: i for i, stem in enumerate(stems)}
        self._first = {stem[: STEM_LETTERS[0]] for stem in stems}

    @staticmethod
    def of(word: str) -> list[str]:
        """The stems of a word; the whole word ends with a space."""
        return [word[:n] for n in STEM_LETTERS if n <= len(word)] + [word + " "]

    def count(self, text: str | None) -> tuple[int, Counter[int]]:
        """The number of words, and how many of them have each stem."""
        words = _WORD.findall((text or "").lower())
        first, width = self._first, STEM_LETTERS[0]
        found: Counter[int] = Counter()
        for word in [w for w in words if w[:width] in first]:
            found.update(self._at[s] for s in self.of(word) if s in self._at)
        return len(words), found

    def rates(self, texts: list[str | None]) -> np.ndarray:
        """A row for each text and a column for each stem."""
        out = np.zeros((len(texts), len(self.stems)), np.float32)
        for row, text in zip(out, texts, strict=True):
            words, found = self.count(text)
            if found:
                row[list(found)] = np.array(list(found.values())) / (words + MORE_WORDS)
        return out


class LabelModel:
    """How often voters fire on toxic and on clean texts, how they go together, and
    how reliable given labels are; fitted by expectation maximisation.

    Votes of either kind of text have means of their own and one covariance, so
    voters that repeat each other count little more than one of them.
    """

    ROUNDS = 3
    #: Added to each voter's variance, for voters that hardly ever fire.
    RIDGE = 0.003
    #: What a text without a label counts in the estimates, against a labelled one.
    UNLABELLED = 0.3

    def fit(self, votes: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """The probability that each text is toxic; NaN labels are unknown."""
        votes = np.column_stack([votes, ~votes.any(axis=1)]).astype(np.float32)
        known, toxic = ~np.isnan(labels), labels > 0
        chance, counted = toxic.astype(float), known.astype(float)
        for _ in range(self.ROUNDS):
            believed = np.where(known, toxic, chance)
            each = np.column_stack([believed * counted, (1 - believed) * counted])
            total = each.sum(axis=0) + 1
            fires = (each.T @ votes + 0.5) / total[:, None]
            spread = (votes * each.sum(axis=1, keepdims=True).astype(np.float32)).T @ votes
            spread = (spread - (fires * total[:, None]).T @ fires) / total.sum()
            weights = np.linalg.solve(spread + self.RIDGE * np.eye(len(spread)), fires[0] - fires[1])
            odds = votes @ weights - fires.mean(axis=0) @ weights + np.log(total[0] / total[1])
            chance = _chance(odds)
            # How often toxic and clean texts are labelled toxic.
            given, sure = toxic[known], chance[known]
            yes = (sure @ given + 1) / (sure.sum() + 2), ((1 - sure) @ given + 1) / ((1 - sure).sum() + 2)
            yes = np.clip(yes, 0.01, 0.99)
            odds[known] += np.where(given, *np.log([yes[0] / yes[1], (1 - yes[0]) / (1 - yes[1])]))
            chance, counted = _chance(odds), np.where(known, 1, self.UNLABELLED)
        return chance


def _chance(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def fit_linear(rates: np.ndarray, chance: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights, the last one constant, of a logistic regression of probabilities on stems."""
    penalty = np.full(2 * rates.shape[1] + 1, ridge)
    penalty[-1] = 1e-6
    weights = np.zeros(len(penalty))
    for _ in range(12):
        slope, curve = penalty * weights, np.diag(penalty)
        for at in range(0, len(rates), 1024):  # copies of a few rows, not of all
            part = ToxicityModel.features(rates[at : at + 1024])
            part = np.column_stack([part, np.ones(len(part))])
            now = _chance(part @ weights)
            slope += part.T @ (now - chance[at : at + 1024])
            curve += (part * (now * (1 - now) + 1e-6)[:, None]).T @ part
        weights -= np.linalg.solve(curve, slope)
    return weights


class ToxicityModel:
    """Scores texts by weighted stems: whether a stem occurs, and its rate."""

    #: Rates are small; this brings them near 1 for a clearly toxic text.
    SCALE = 100.0

    def __init__(self, stems: list[str], weights: np.ndarray) -> None:
        self._stems = Stems(stems)
        self._occurs, self._rate = weights[:-1].reshape(2, len(stems)).tolist()
        self._constant = float(weights[-1])

    @classmethod
    def features(cls, rates: np.ndarray) -> np.ndarray:
        return np.column_stack([rates > 0, rates * np.float32(cls.SCALE)])

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Chances from 0 to 1; a text without any stem gets the constant one."""
        odds = np.full(len(texts), self._constant)
        for i, text in enumerate(texts):
            words, found = self._stems.count(text)
            if found:
                scale = self.SCALE / (words + MORE_WORDS)
                odds[i] += sum(self._occurs[s] + self._rate[s] * n * scale for s, n in found.items())
        return _chance(odds)


def _toxic_stems(sample: DataFrame, toxic: int) -> list[str]:
    """The stems that at least one in 200 toxic texts has."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"]:
                words = set(_WORD.findall((text or "").lower()))
                found.update({s for w in words if len(w) >= STEM_LETTERS[0] for s in Stems.of(w)})
        counted = list(found.items())
        for at in range(0, len(counted), 50_000):
            yield pd.DataFrame(counted[at : at + 50_000], columns=["stem", "n"])

    counted = sample.where("toxic").select("text").mapInPandas(run, "stem string, n long")
    stems = counted.groupBy("stem").agg(F.sum("n").alias("n")).where(F.col("n") >= max(3, toxic / 200))
    return [r["stem"] for r in stems.orderBy("stem").collect()]


def _choose_stems(sample: DataFrame, candidates: list[str]) -> list[tuple[str, float]]:
    """The ``FEATURES`` stems that tell toxic from clean texts best, each with its best rate."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        stems = Stems(candidates)
        fired = np.zeros((2, len(RATES), len(candidates)), np.int64)
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
                words, found = stems.count(text)
                at = np.fromiter(found, np.int64, len(found))
                rate = np.fromiter(found.values(), float, len(found)) / (words + MORE_WORDS)
                for level, least in enumerate(RATES):
                    fired[int(toxic), level, at[rate >= least]] += 1
        level, stem = np.nonzero(fired[1])
        yield pd.DataFrame(
            {
                "stem": stem,
                "level": level,
                "toxic": fired[1, level, stem],
                "clean": fired[0, level, stem],
            }
        )

    counted = sample.select("text", "toxic").mapInPandas(
        run, "stem int, level int, toxic long, clean long"
    )
    # At most a row for each candidate and rate.
    summed = counted.groupBy("stem", "level").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    table = summed.toArrow().to_pandas()
    every = sample.agg(F.expr("count_if(toxic)"), F.expr("count_if(NOT toxic)")).first()
    lift = np.log((table["toxic"] / every[0]) / ((table["clean"] + 0.5) / every[1]))
    # The exponent of how unlikely so many toxic texts are by chance.
    table["gain"] = table["toxic"] * (lift - 1)
    table = table[table["gain"] > LEAST_GAIN]
    best = table.sort_values(["gain", "level", "stem"], ascending=[False, True, True])
    best = best.drop_duplicates("stem")
    # Of stems that continue each other and fire alike, one is enough.
    best["family"] = [candidates[s][: STEM_LETTERS[0]] for s in best["stem"]]
    best = best.drop_duplicates(["family", "toxic", "clean"]).head(FEATURES)
    return [(candidates[s], RATES[r]) for s, r in zip(best["stem"], best["level"], strict=True)]


def _learning_texts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Columns text and toxic of labelled documents and of some without a label (null)."""
    given = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id")
    given = given.agg((F.max("toxic") > 0).alias("toxic"))
    chosen = given.where(drawn("doc_id", LABELLED_DOCUMENTS, given.count()))
    texts = documents.where("doc_id IS NOT NULL").select("doc_id", "text")
    others = texts.where(drawn("doc_id", OTHER_DOCUMENTS, texts.count())).join(
        given, "doc_id", "left_anti"
    )
    both = texts.join(F.broadcast(chosen), "doc_id").unionByName(others, allowMissingColumns=True)
    return cut_lineage(both.select("text", "toxic"))


def train_model(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from ``documents``; ``labels`` has doc_id and toxic (1, 0 or null).

    About ``LABELLED_DOCUMENTS`` are drawn if more have labels, and unlabelled ones
    from about ``OTHER_DOCUMENTS``.  An id with several labels is toxic if one of
    them says so.  Without labels of both kinds every score is the share of toxic
    ones, or 0 without any.
    """
    ship_package(documents.sparkSession)
    sample = _learning_texts(documents, labels)
    labelled = sample.where("toxic IS NOT NULL")
    toxic, every = labelled.agg(F.expr("count_if(toxic)"), F.count(F.lit(1))).first()
    if toxic in (0, every):
        chance = min(max(toxic / max(1, every), 1e-9), 1 - 1e-9)
        return ToxicityModel([], np.array([np.log(chance / (1 - chance))]))

    chosen = _choose_stems(labelled, _toxic_stems(labelled, toxic))
    stems = [stem for stem, _ in chosen]
    least = np.array([max(rate, 1e-9) for _, rate in chosen])
    patterns = [re.compile(pattern) for pattern in PATTERN_VOTERS.values()]

    def look(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = Stems(stems)
        for batch in batches:
            rates = known.rates(list(batch["text"]))
            fired = [[bool(p.search(text or "")) for p in patterns] for text in batch["text"]]
            yield pd.DataFrame(
                {
                    "toxic": batch["toxic"],
                    "rates": [r.tobytes() for r in rates],
                    "patterns": [np.array(f, bool).tobytes() for f in fired],
                }
            )

    seen = sample.mapInPandas(look, "toxic boolean, rates binary, patterns binary").toArrow().to_pandas()
    rates = np.frombuffer(b"".join(seen["rates"]), np.float32).reshape(len(seen), len(stems))
    fired = np.frombuffer(b"".join(seen["patterns"]), bool).reshape(len(seen), len(patterns))
    votes = np.column_stack([rates >= least, fired])
    chance = LabelModel().fit(votes, seen["toxic"].astype(float).to_numpy())
    return ToxicityModel(stems, fit_linear(rates, chance))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``documents`` with ``toxicity``, the chance that a text is toxic; only ``text`` is read.

    Null texts count as empty.  A column of that name is replaced.
    """
    ship_package(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(shared.value.score(texts.where(texts.notna(), None).tolist()))

    return documents.withColumn("toxicity", score("text"))


def learn_toxicity(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model trained on documents that are not held out."""
    return train_model(documents.where(~held_out()), labels.where(~held_out()))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """The toxicity of every row of ``documents``, learned from the labels not held out."""
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    return score_toxicity(documents, learn_toxicity(documents, labels)).select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )
