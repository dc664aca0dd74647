"""Packing documents into training sequences by power-of-two decomposition.

The tokens of a document are cut into pieces whose lengths are powers of two:
as many of the longest length as fit, then one for each binary digit of the
rest. Every piece is a sequence by itself, so no sequence crosses documents and
none needs padding. Training draws its batches from one length at a time.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.llm.batches import slices, split_words
from sentiflow.llm.common import read_documents

MAX_TOKENS = 2048
END_OF_TEXT = 1

# Distinct words whose token ids a Python worker remembers.
REMEMBERED_WORDS = 1_000_000
# So many new words are encoded as one text, with a mark between them.
WORDS_AT_ONCE = 100
MARK = "\x1e"

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long"


class WordEncoder:
    """Token ids of texts for a tokenizer that never joins text across white space.

    Such a tokenizer encodes each word by itself, so every distinct word is
    encoded once and its ids are copied to where the word occurs.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark deals out the cores
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}
        mark = self._encoded([MARK])[0]
        self.mark = int(mark[0]) if len(mark) == 1 else -1

    def _encoded(self, texts: list[str]) -> list[np.ndarray]:
        made = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(encoding.ids, "<u4") for encoding in made]

    def _new_ids(self, words: list[str]) -> Iterator[bytes]:
        """Token ids of each word. Calls for single words would cost more than
        their encoding."""
        groups = [words[i : i + WORDS_AT_ONCE] for i in range(0, len(words), WORDS_AT_ONCE)]
        for group, ids in zip(groups, self._encoded([f" {MARK} ".join(group) for group in groups])):
            marks = np.flatnonzero(ids == self.mark)
            if len(marks) == len(group) - 1:
                data, at = ids.tobytes(), 0
                for end in [*(4 * marks).tolist(), len(data)]:
                    yield data[at:end]
                    at = end + 4
            else:  # some word contains the mark
                yield from (alone.tobytes() for alone in self._encoded(group))

    def _ids(self, words: list[str]) -> list[bytes]:
        found = list(map(self.known.get, words))
        new = [i for i, ids in enumerate(found) if ids is None]
        for i, ids in zip(new, self._new_ids([words[i] for i in new])):
            found[i] = ids
            if len(self.known) < REMEMBERED_WORDS:
                self.known[words[i]] = ids
        return found

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, each text's followed by the end token, and where
        the texts start in it."""
        words = split_words(texts)
        end = np.array([END_OF_TEXT], "<u4").tobytes()
        by_word = pa.array([*self._ids(words.distinct.to_pylist()), end], pa.binary())
        # The end token is one more word of every text.
        codes = np.insert(words.codes, words.starts[1:], len(by_word) - 1)
        placed = by_word.take(pa.array(codes))
        _, offsets, ids = placed.buffers()
        at = np.frombuffer(offsets, np.int32, len(codes) + 1)[words.starts + np.arange(len(words.starts))]
        return np.frombuffer(ids, "<u4", at[-1] // 4), at.astype(np.int64) // 4


def cut(n_tokens: np.ndarray, longest: int = MAX_TOKENS) -> tuple[np.ndarray, np.ndarray]:
    """Piece lengths of documents with so many tokens, longest first, and how
    many pieces each document has."""
    digits = longest >> np.arange(1, longest.bit_length())
    counts = np.column_stack([n_tokens // longest, (n_tokens[:, None] & digits) > 0]).astype(np.int64)
    sizes = np.broadcast_to(np.concatenate([[longest], digits]), counts.shape)
    return np.repeat(sizes.ravel(), counts.ravel()), counts.sum(axis=1)


_ENCODERS: dict[str, WordEncoder] = {}


def _packer(tokenizer_file: str, longest: int):
    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A worker that serves several tasks keeps the words it knows.
        if tokenizer_file not in _ENCODERS:
            _ENCODERS[tokenizer_file] = WordEncoder(tokenizer_file)
        encoder = _ENCODERS[tokenizer_file]
        for part in slices(batches):
            ids, starts = encoder.encode(part["text"])
            n_tokens = np.diff(starts)
            lengths, n_pieces = cut(n_tokens, longest)
            doc = np.repeat(np.arange(len(n_tokens)), n_pieces)
            ends = np.cumsum(lengths)
            offsets = pa.array(np.concatenate([[0], ends]) * 4, pa.int32()).buffers()[1]
            binary = pa.Array.from_buffers(pa.binary(), len(lengths), [None, offsets, pa.py_buffer(ids)])
            yield pa.record_batch(
                [
                    part["doc_id"].take(pa.array(doc)),
                    pa.array(ends - lengths - starts[doc]),
                    pa.array(lengths),
                    binary,
                    pa.array(n_tokens[doc]),
                ],
                ["doc_id", "start", "length", "ids", "doc_tokens"],
            )

    return pack


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_documents(
    docs: DataFrame, tokenizer_file: str | None = None, longest: int = MAX_TOKENS
) -> DataFrame:
    """Training sequences of all documents, each one piece of one document.

    Returns ``doc_id``, ``start`` (tokens of the document before the piece),
    ``length`` (a power of two up to ``longest``), ``ids`` (little-endian
    unsigned 32-bit token ids), ``doc_tokens`` and ``sequence_id``. A document's
    tokens end with id 1; a null or empty text has only that. Rows that repeat a
    document are packed as often as they occur.

    The tokenizer file must be readable on every executor, and its tokenizer
    must drop white space. For batches of equal length, write the result
    partitioned by ``length``.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    pieces = texts.mapInArrow(_packer(tokenizer_file or default_tokenizer(), longest), PIECES)
    return pieces.withColumn("sequence_id", F.monotonically_increasing_id())


def piece_digests(pieces: DataFrame) -> DataFrame:
    """Packed pieces with a checksum in place of their token ids."""
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        F.lit(0).cast("long").alias("offset"),
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the tokens of every document stand in the packed sequences."""
    return piece_digests(pack_documents(read_documents(spark, tables_dir)))
