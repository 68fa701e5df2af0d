"""Byte-level BPE encoding and decoding through a serialised sentencepiece model.

A rank file lists byte strings in the order in which they were merged.  The
same vocabulary is written as a sentencepiece BPE model: every byte becomes
one printable character, every byte string one piece whose score is its
negative rank, and normalisation is switched off.  Merging the best-scored
pair is then merging the lowest rank, so the model gives the ids of the rank
file.  Texts are cut into pre-tokens by the split pattern first and each
distinct pre-token is encoded once per worker.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterable, Iterator
from itertools import chain

import pandas as pd
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import sentencepiece_model_pb2 as model_pb2

from vicinity.session import ship_package

#: How texts are cut before encoding: contractions, letters, numbers, other
#: signs (each with at most one leading space) and white space.  White space is
#: spelled as the Unicode property, which leaves out the control characters
#: 1C to 1F.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
    r"| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)

#: Pre-tokens a worker remembers before it starts anew.
CACHED_PRETOKENS = 1_000_000


def byte_characters() -> list[str]:
    """One printable character for each byte value, white space and controls included."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


def read_ranks(path: str) -> list[bytes]:
    """The byte strings of a rank file in order of rank."""
    with open(path, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in pairs)
    if [rank for rank, _ in ranked] != list(range(len(ranked))):
        raise ValueError(f"{path}: ranks must run from 0 without gaps")
    return [token for _, token in ranked]


def serialise_model(tokens: list[bytes]) -> bytes:
    """A sentencepiece BPE model in which piece ``i`` stands for ``tokens[i]``."""
    characters = byte_characters()
    model = model_pb2.ModelProto()
    for rank, token in enumerate(tokens):
        model.pieces.add(piece="".join(characters[b] for b in token), score=-float(rank))
    model.pieces.add(piece="<unk>", score=0.0, type=model_pb2.ModelProto.SentencePiece.UNKNOWN)
    model.trainer_spec.model_type = model_pb2.TrainerSpec.BPE
    model.trainer_spec.vocab_size = len(model.pieces)
    model.trainer_spec.unk_id = len(tokens)
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    return model.SerializeToString()


class ByteBpe:
    """Encodes texts to ids and decodes ids to bytes with a serialised model."""

    def __init__(self, model: bytes, split_pattern: str = SPLIT_PATTERN) -> None:
        self._pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._split = regex.compile(split_pattern)
        self._byte_of = {c: b for b, c in enumerate(byte_characters())}
        self._mapped = {b: c for c, b in self._byte_of.items()}
        self._known: dict[str, list[int]] = {}
        size = self._pieces.get_piece_size() - 1  # the last piece is the unknown one
        self._bytes = [
            bytes(self._byte_of[c] for c in self._pieces.id_to_piece(i)) for i in range(size)
        ]

    def _learn(self, pretokens: set[str]) -> None:
        new = list(pretokens.difference(self._known))
        latin = [t.encode().decode("latin-1").translate(self._mapped) for t in new]
        self._known.update(zip(new, self._pieces.encode(latin, num_threads=1), strict=True))

    def encode(self, texts: Iterable[str]) -> Iterator[list[int]]:
        """The ids of each text, in turn."""
        for text in texts:
            pretokens = self._split.findall(text)
            if len(self._known) > CACHED_PRETOKENS:
                self._known.clear()
            self._learn(set(pretokens))
            yield list(chain.from_iterable(map(self._known.__getitem__, pretokens)))

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self._bytes.__getitem__, ids))


_LOADED: dict[bytes, ByteBpe] = {}


def load(model: bytes) -> ByteBpe:
    """The encoder of a serialised model, built once per Python process."""
    key = hashlib.sha256(model).digest()
    if key not in _LOADED:
        _LOADED[key] = ByteBpe(model)
    return _LOADED[key]


def encode_documents(documents: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id``, ``text`` and the token ids of every document.

    A null text has the ids of an empty one: none.  Repeated rows stay; other
    columns are not read.
    """
    ship_package(documents.sparkSession)
    model = serialise_model(read_ranks(ranks_path))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = load(model)
        for batch in batches:
            texts = batch["text"].where(batch["text"].notna(), "")
            yield batch.assign(ids=list(bpe.encode(texts)))

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInPandas(
        run, f"doc_id {kind}, text string, ids array<int>"
    )


def decode_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id`` and the bytes that the ids of every row stand for; null ids: none."""
    ship_package(encoded.sparkSession)
    model = serialise_model(read_ranks(ranks_path))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = load(model)
        for batch in batches:
            ids = (() if x is None else x for x in batch["ids"])
            yield pd.DataFrame({"doc_id": batch["doc_id"], "data": [bpe.decode(x) for x in ids]})

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInPandas(run, f"doc_id {kind}, data binary")


def round_trip_digests(documents: DataFrame, ranks_path: str) -> DataFrame:
    """Digests of what encoding every document gives and of what decoding gives back.

    Columns: doc_id, n_tokens, ids_sha256 (of the decimal ids joined by commas)
    and decoded_sha256.  Encoding and decoding share one pass, so no ids leave
    the task.  A null text counts as empty.
    """
    ship_package(documents.sparkSession)
    model = serialise_model(read_ranks(ranks_path))
    decimals = [str(i) for i in range(50_000)]

    def digests(bpe: ByteBpe, texts: Iterable[str]) -> Iterator[tuple[int, str, str]]:
        for ids in bpe.encode(texts):
            top = max(ids, default=0)
            decimals.extend(map(str, range(len(decimals), top + 1)))
            joined = ",".join(map(decimals.__getitem__, ids)).encode()
            yield (
                len(ids),
                hashlib.sha256(joined).hexdigest(),
                hashlib.sha256(bpe.decode(ids)).hexdigest(),
            )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = load(model)
        for batch in batches:
            texts = batch["text"].where(batch["text"].notna(), "")
            found = pd.DataFrame(
                list(digests(bpe, texts)), columns=["n_tokens", "ids_sha256", "decoded_sha256"]
            )
            found.insert(0, "doc_id", batch["doc_id"].array)
            yield found

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInPandas(
        run, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )


def document_token_digests(
    spark: SparkSession, tables: str, tokenizers: str | None = None
) -> DataFrame:
    """Encode and decode every row of ``documents`` with the multilingual vocabulary.

    ``tokenizers`` is the folder of the rank file, by default $TOKENIZER_DIR.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return round_trip_digests(
        spark.read.parquet(f"{tables}/documents.parquet"),
        os.path.join(folder, "byte_bpe_multi_50k.tiktoken"),
    )
