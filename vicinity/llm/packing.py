"""Packing documents into fixed-length sequences with a grouping genetic algorithm.

Documents are tokenised, and those longer than a sequence are cut.  The pieces
are dealt into cells of bounded size.  Each cell is packed by several islands,
populations that evolve apart: crossover injects whole well-filled sequences
of one packing into another, removes the pieces that are then there twice, and
best-fits the displaced ones.  Between epochs every island passes its elite to
its neighbour, and the best packing of any island is the cell's.  What the
cells leave in badly filled sequences is dealt and packed once more.
"""

from __future__ import annotations

import os
import re
import unicodedata
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from random import Random

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vicinity.llm.byte_bpe import byte_characters
from vicinity.session import cut_lineage, ship_package

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1

#: Pieces of a cell, islands that evolve a cell, and epochs between which the
#: islands exchange their elite.
CELL_PIECES = 2048
ISLANDS = 3
EPOCHS = 2
GENERATIONS = 12
POPULATION = 6
#: A sequence at least this full stays as it is after the first packing.
WELL_FILLED = 0.995

PIECES_SCHEMA = "piece int, start long, length long, ids_crc32 long"


class WordTokenizer:
    """Ids of whole texts for a vocabulary of lower-case words.

    The tokenizer drops white space and never joins what it separates, so each
    distinct word is encoded once and remembered.  Words in Latin letters go
    straight to the tokenizer's model; chunks with other characters, whose lower
    case and letters depend on the Unicode version, through all of it.
    """

    KNOWN_WORDS = 300_000
    #: White space for Python but not for the tokenizer.
    _SEPARATORS = re.compile("[\x1c-\x1f]")
    _LATIN = re.compile("[\x00-\x1b\x20-\u017f]*")
    _LETTERS = "a-zªµºß-öø-\u017f"
    _NUMBERS = "0-9²³¹¼-¾"
    _WORDS = re.compile(
        f"[{_LETTERS}]+|[{_NUMBERS}]|'(?:s|t|re|ve|m|ll|d)|[^\\s{_LETTERS}{_NUMBERS}]+"
    )

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        #: How special tokens begin; texts with such a string go through the tokenizer whole.
        self._marks = {t.content[:2] for t in self._tokenizer.get_added_tokens_decoder().values()}
        self._model = self._tokenizer.model
        self._character = byte_characters()
        self._known: dict[str, bytes] = {}

    def _whole(self, text: str) -> bytes:
        ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes()

    def _word(self, word: str) -> bytes:
        # Letters and digits of ASCII stand for their own bytes.
        plain = word.isascii() and word.isalnum()
        mapped = word if plain else "".join(map(self._character.__getitem__, word.encode()))
        return b"".join([t.id.to_bytes(4, "little") for t in self._model.tokenize(mapped)])

    def _latin(self, text: str) -> bytes:
        words = self._WORDS.findall(unicodedata.normalize("NFC", text).lower())
        if len(self._known) > self.KNOWN_WORDS:
            self._known.clear()
        for word in set(words).difference(self._known):
            self._known[word] = self._word(word)
        return b"".join(map(self._known.__getitem__, words))

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit numbers."""
        if any(mark in text for mark in self._marks):
            return self._whole(text)
        if self._LATIN.fullmatch(text):
            return self._latin(text)
        if self._SEPARATORS.search(text):
            return self._whole(text)
        return b"".join(
            self._latin(chunk) if self._LATIN.fullmatch(chunk) else self._whole(chunk)
            for chunk in text.split()
        )


_TOKENIZERS: dict[int, WordTokenizer] = {}


def load_tokenizer(definition: str) -> WordTokenizer:
    """The tokenizer of a definition, built once per Python process."""
    key = zlib.crc32(definition.encode())
    if key not in _TOKENIZERS:
        _TOKENIZERS[key] = WordTokenizer(definition)
    return _TOKENIZERS[key]


def cut_pieces(ids: bytes, capacity: int) -> Iterator[tuple[int, int, int, int]]:
    """(piece, start, length, CRC-32) of a document's ids, cut where they exceed ``capacity``."""
    step = 4 * capacity
    for piece, at in enumerate(range(0, len(ids), step)):
        part = ids[at : at + step]
        yield piece, at // 4, len(part) // 4, zlib.crc32(part)


def tokenise(documents: DataFrame, tokenizer_path: str, capacity: int) -> DataFrame:
    """The pieces of every document: doc_id and the columns of ``PIECES_SCHEMA``.

    Each document ends with ``END_OF_DOCUMENT``; a null text counts as empty.
    """
    ship_package(documents.sparkSession)
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = load_tokenizer(definition)
        for batch in batches:
            rows = [
                (doc_id, *piece)
                for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True)
                for piece in cut_pieces(tokenizer.encode(text or "") + end, capacity)
            ]
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    keyed = documents.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"))
    return keyed.mapInPandas(run, f"doc_id {kind}, {PIECES_SCHEMA}")


class Packing:
    """One packing of a cell: sequences as lists of piece numbers."""

    def __init__(self, lengths: list[int], capacity: int, bins: list[list[int]]) -> None:
        self.lengths = lengths
        self.capacity = capacity
        self.bins = bins
        self.fill = [sum(map(lengths.__getitem__, b)) for b in bins]

    def fitness(self) -> tuple[int, float]:
        """Fewer sequences first, then more uneven ones: they leave room for others."""
        return -len(self.bins), sum(f * f for f in self.fill)

    def best_fit(self, pieces: Iterable[int]) -> None:
        """Put each piece into the fullest sequence with room for it, or a new one."""
        room = sorted((self.capacity - f, i) for i, f in enumerate(self.fill))
        for piece in pieces:
            length = self.lengths[piece]
            at = bisect_left(room, (length, -1))
            if at == len(room):
                self.bins.append([])
                self.fill.append(0)
                free, i = self.capacity, len(self.bins) - 1
            else:
                free, i = room.pop(at)
            self.bins[i].append(piece)
            self.fill[i] += length
            insort(room, (free - length, i))

    def without(self, drop: set[int], injected: list[list[int]]) -> tuple[Packing, list[int]]:
        """The sequences that share no piece with ``drop``, plus ``injected``; and
        the other pieces, longest first."""
        kept, displaced = [], []
        for b in self.bins:
            if drop.isdisjoint(b):
                kept.append(b[:])
            else:
                displaced += [p for p in b if p not in drop]
        displaced.sort(key=lambda p: -self.lengths[p])
        return Packing(self.lengths, self.capacity, kept + [b[:] for b in injected]), displaced

    def crossover(self, other: Packing, random: Random) -> Packing:
        """This packing with some of the fullest sequences of ``other`` injected."""
        order = sorted(range(len(other.bins)), key=lambda i: -other.fill[i])
        best = order[: max(1, len(order) // 2)]
        injected = [other.bins[i] for i in random.sample(best, max(1, len(best) // 4))]
        child, displaced = self.without({p for b in injected for p in b}, injected)
        child.best_fit(displaced)
        return child

    def mutate(self, random: Random) -> Packing:
        """Dissolve the emptiest sequence and a few others, and place their pieces anew."""
        if not self.bins:
            return self
        gone = {min(range(len(self.bins)), key=self.fill.__getitem__)}
        gone.update(random.sample(range(len(self.bins)), max(1, len(self.bins) // 20)))
        pieces = [p for i in gone for p in self.bins[i]]
        rest, _ = self.without(set(pieces), [])
        rest.best_fit(sorted(pieces, key=lambda p: -self.lengths[p] * random.uniform(0.9, 1.0)))
        return rest

    def labels(self) -> bytes:
        """The sequence number of every piece."""
        out = np.zeros(len(self.lengths), "<i4")
        for i, b in enumerate(self.bins):
            out[b] = i
        return out.tobytes()

    @classmethod
    def from_labels(cls, lengths: list[int], capacity: int, labels: bytes) -> Packing:
        bins: dict[int, list[int]] = {}
        for piece, label in enumerate(np.frombuffer(labels, "<i4").tolist()):
            bins.setdefault(label, []).append(piece)
        return cls(lengths, capacity, list(bins.values()))


def evolve(lengths: list[int], capacity: int, elites: list[bytes], seed: int) -> Packing:
    """One epoch of one island, from the elites it is given or from scratch."""
    random = Random(seed)
    fewest = -(-sum(lengths) // capacity)
    population = [Packing.from_labels(lengths, capacity, e) for e in elites]
    while len(population) < POPULATION:
        # The first island starts from plain best-fit-decreasing, the others from
        # orders that stray from it.
        stray = 0.0 if not population and not seed else 0.3
        order = sorted(
            range(len(lengths)), key=lambda p: -lengths[p] * (1 - stray * random.random())
        )
        packing = Packing(lengths, capacity, [])
        packing.best_fit(order)
        population.append(packing)
    for _ in range(GENERATIONS):
        population.sort(key=Packing.fitness, reverse=True)
        if len(population[0].bins) <= fewest:
            break
        half = population[: POPULATION // 2]
        children = [
            random.choice(half).crossover(random.choice(population), random).mutate(random)
            for _ in range(POPULATION - len(half))
        ]
        population = half + children
    return max(population, key=Packing.fitness)


def _epoch(islands: DataFrame, capacity: int, epoch: int) -> DataFrame:
    """Evolve every row (cell, island, lengths, elites) once; elites becomes the best packing."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            best = []
            for row in batch.itertuples():
                lengths = np.frombuffer(row.lengths, "<i4").tolist()
                seed = row.island + ISLANDS * epoch
                packing = evolve(lengths, capacity, list(row.elites), seed)
                best.append((packing.labels(), *packing.fitness()))
            labels, bins, evenness = zip(*best, strict=True) if best else ((), (), ())
            yield batch[["cell", "island", "lengths"]].assign(
                elites=[[x] for x in labels], bins=bins, evenness=evenness
            )

    return islands.select("cell", "island", "lengths", "elites").mapInPandas(
        run,
        "cell long, island int, lengths binary, elites array<binary>, bins long, evenness double",
    )


def _gather_cell(key: tuple[int], pieces: pd.DataFrame) -> pd.DataFrame:
    ordered = pieces.sort_values("row")
    return pd.DataFrame(
        {
            "cell": [key[0]],
            "rows": [ordered["row"].to_numpy("<i8").tobytes()],
            "lengths": [ordered["length"].to_numpy("<i4").tobytes()],
        }
    )


def pack_cells(pieces: DataFrame, capacity: int, cells: int) -> DataFrame:
    """Pack (row, length) rows, dealt into ``cells`` cells.

    Returns row, cell, bin, the offset in its sequence and the sequence's fill.
    """
    cell = F.pmod(F.xxhash64("row"), F.lit(cells)).alias("cell")
    gathered = cut_lineage(
        pieces.select("row", "length", cell)
        .groupBy("cell")
        .applyInPandas(_gather_cell, "cell long, rows binary, lengths binary")
    )
    islands = gathered.select(
        "cell",
        "lengths",
        F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"),
        F.array().cast("array<binary>").alias("elites"),
    ).repartition(F.col("cell"), F.col("island"))
    evolved = _epoch(islands, capacity, 0)
    for epoch in range(1, EPOCHS):
        evolved = cut_lineage(evolved)
        # Every island keeps its own elite and gets its neighbour's.
        migrants = evolved.select(
            "cell",
            F.pmod(F.col("island") + 1, F.lit(ISLANDS)).alias("island"),
            F.col("elites").alias("migrants"),
        )
        met = evolved.join(migrants, ["cell", "island"]).withColumn(
            "elites", F.concat("elites", "migrants")
        )
        evolved = _epoch(met, capacity, epoch)
    best = evolved.groupBy("cell").agg(
        F.max_by("elites", F.struct("bins", "evenness", -F.col("island"))).alias("elites")
    )

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                bins = np.frombuffer(row.elites[0], "<i4")
                placed = pd.DataFrame(
                    {
                        "row": np.frombuffer(row.rows, "<i8"),
                        "cell": row.cell,
                        "bin": bins,
                        "length": np.frombuffer(row.lengths, "<i4"),
                    }
                )
                of_bin = placed.groupby("bin")["length"]
                placed["at"] = of_bin.cumsum() - placed["length"]
                placed["fill"] = of_bin.transform("sum")
                yield placed[["row", "cell", "bin", "length", "at", "fill"]]

    return cut_lineage(
        gathered.join(best, "cell").mapInPandas(
            place, "row long, cell long, bin long, length long, at long, fill long"
        )
    )


def _sequence_id(turn: int, cell: Column, number: Column) -> Column:
    """Distinct for each packing turn, cell and sequence: a cell has fewer than 2^20."""
    return F.shiftleft(F.shiftleft(cell, 20) + number, 2) + F.lit(turn)


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign a sequence to every row with a ``length`` from 1 to ``capacity``.

    Adds sequence_id and offset.  Pieces of one sequence follow each other from
    offset 0 without gaps.  Repeated rows are pieces of their own; an empty
    table gives an empty result.
    """
    ship_package(pieces.sparkSession)
    fixed = cut_lineage(pieces.withColumn("row", F.monotonically_increasing_id()))
    whole = fixed.where(F.col("length") >= capacity).select(
        "row", _sequence_id(0, F.col("row"), F.lit(0)).alias("sequence_id"), F.lit(0).alias("at")
    )
    open_pieces = fixed.where(F.col("length") < capacity)
    cells = -(-open_pieces.count() // CELL_PIECES)
    placed = pack_cells(open_pieces, capacity, max(1, cells))
    full = F.col("fill") >= WELL_FILLED * capacity
    left = placed.where(~full)
    again = pack_cells(left, capacity, max(1, -(-left.count() // CELL_PIECES)))
    parts = whole
    for turn, part in ((1, placed.where(full)), (2, again)):
        number = _sequence_id(turn, F.col("cell"), F.col("bin"))
        parts = parts.unionByName(part.select("row", number.alias("sequence_id"), "at"))
    return fixed.join(parts, "row").withColumnRenamed("at", "offset").drop("row")


def pack_documents(
    documents: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenise, cut and pack every document.

    Returns a row per piece: doc_id, piece, start, length, ids_crc32,
    sequence_id and offset.  A document without text has one piece, its end.
    """
    pieces = tokenise(documents, tokenizer_path, capacity)
    return pack_pieces(pieces, capacity).withColumn("offset", F.col("offset").cast("long"))


def pack_documents_with(
    documents: DataFrame, tokenizers: str | None = None
) -> DataFrame:
    """Pack with the word vocabulary in the folder ``tokenizers``, by default $TOKENIZER_DIR."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return pack_documents(documents, os.path.join(folder, "word_bpe_49k.json"))


def document_packing(
    spark: SparkSession, tables: str, tokenizers: str | None = None
) -> DataFrame:
    """Pack all of ``documents`` into sequences of 4096 tokens."""
    return pack_documents_with(spark.read.parquet(f"{tables}/documents.parquet"), tokenizers)
