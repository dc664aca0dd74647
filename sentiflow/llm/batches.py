"""Vectorised text work on Arrow batches, for operators that run Python in tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Texts are worked on in slices of about this many bytes, which bounds memory
# whatever the batch size; one longer text is a slice of its own.
SLICE_BYTES = 4 << 20


class Words(NamedTuple):
    """The words of some texts: ``codes`` index ``distinct``, and the words of
    text ``i`` stand at ``starts[i]`` to ``starts[i + 1]``."""

    codes: np.ndarray
    distinct: pa.Array
    starts: np.ndarray


def slices(batches: Iterable[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches into slices of about ``SLICE_BYTES`` of text."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False)
        part = (np.cumsum(size, dtype=np.int64) - size) // SLICE_BYTES
        ends = np.append(np.flatnonzero(np.diff(part)) + 1, len(part))
        start = 0
        for end in ends:
            if end > start:
                yield batch.slice(start, end - start)
            start = end


def split_words(texts: pa.Array) -> Words:
    """Split at ASCII white space; a null text has no words."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    found = lists.flatten()
    filled = pc.not_equal(found, "").to_numpy(zero_copy_only=False)
    bounds = lists.offsets.to_numpy().astype(np.int64)
    before = np.concatenate([[0], np.cumsum(filled)])
    coded = found.filter(pa.array(filled)).dictionary_encode()
    return Words(
        coded.indices.to_numpy(zero_copy_only=False).astype(np.int64),
        coded.dictionary,
        before[bounds - bounds[0]],
    )


def hash_strings(values: pa.Array) -> np.ndarray:
    """A 64-bit hash per string."""
    # Several times as fast as to_pylist, which makes an Arrow scalar of each value first.
    strings = values.to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, strings), np.uint64, len(strings))


def sorted_set(hashes: np.ndarray) -> np.ndarray:
    """The distinct values in order. For as many as a text has, sorting takes a
    fraction of the time of ``np.unique``, which fills a hash table."""
    found = np.sort(hashes)
    return found[np.append(True, found[1:] != found[:-1])] if len(found) else found


def mix(hashes: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers, one to one."""
    h = hashes.astype(np.uint64, copy=True)
    for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        h ^= h >> np.uint64(33)
        h *= np.uint64(factor)
    return h ^ (h >> np.uint64(33))


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indexes ``starts[i]`` to ``starts[i] + lengths[i]`` of every i, in order."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(lengths.sum())
