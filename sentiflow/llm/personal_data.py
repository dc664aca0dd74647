"""Finding personal data: mail and network addresses, card and phone numbers.

Patterns find what is written in full. A skip-chain conditional random field then
labels all words with a digit or an ``@``: neighbours influence each other, and so
do words far apart that repeat or resemble each other. A phone number that stands
without its country code, a card number with a slip in it or the account name of
a mail address is so found from one full mention elsewhere in the document. Loopy
message passing spreads the labels. What the patterns found stays as it is.

The field is trained piece by piece on what the patterns find in a sample of the
documents: how often words of a shape, and pairs of neighbours, have each label.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.llm.batches import slices
from sentiflow.llm.common import read_documents

KINDS = ("email", "ip", "card", "phone")
LABELS = len(KINDS) + 1  # 0 is any other word

# The field is trained on about so many documents, and keeps so many word shapes.
SAMPLE_DOCS = 100_000
MAX_SHAPES = 50_000
# What shapes are taken for before any are seen: so many words, nearly all of them
# no personal data.
PRIOR_WORDS = 2.0
PRIOR = np.array([0.98, 0.005, 0.005, 0.005, 0.005])
# Logarithmic weights: how much it counts that two words resemble each other, and
# how much their shape can tell against a label at most.
TIE = 10.0
FLOOR = -8.0
ROUNDS = 30

_MAIL_NAME = "".join(map(chr, [*range(48, 58), *range(65, 91), *range(97, 123)])) + "._%+-"
_MAIL_HOST = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# A word with a digit or an @, from its start.
_TELLING = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+")
_EDGES = ".,;:!?\"'`<>[]{}#*%$&|=/"

_SPANS = "array<struct<kind: string, start: int, stop: int>>"
_SPAN_TYPE = pa.list_(pa.struct({"kind": pa.string(), "start": pa.int32(), "stop": pa.int32()}))

_EXAMPLES = pa.schema({"shape": pa.string(), "label": pa.int32(), "before": pa.int32(), "n": pa.int64()})


class Span(NamedTuple):
    start: int
    kind: int
    stop: int


class Word(NamedTuple):
    """A word that may be personal data: its place without punctuation around it,
    its label if a pattern found it (else 0), and whether it follows right after
    the word before it in the list."""

    start: int
    stop: int
    text: str
    label: int
    follows: bool


def _luhn(digits: str) -> bool:
    """The check sum of card numbers."""
    numbers = [int(d) for d in reversed(digits)]
    return (sum(numbers[::2]) + sum(sum(divmod(2 * d, 10)) for d in numbers[1::2])) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]+", "", text)


def _is_ip(match: str) -> bool:
    parts = [x.lstrip("0") for x in match.split(".")]
    return all(len(x) <= 3 and int(x or 0) <= 255 for x in parts)


def _is_card(match: str) -> bool:
    number = _digits(match)
    return 14 <= len(number) <= 19 and _luhn(number)


def written_in_full(text: str) -> list[Span]:
    """What the patterns find, in order."""
    found = []
    end = 0
    for m in _MAIL_HOST.finditer(text):
        before = text[max(end, text.rfind("@", end, m.start()) + 1) : m.start()]
        name = len(before) - len(before.rstrip(_MAIL_NAME))
        if name:
            found.append(Span(m.start() - name, 1, end := m.end()))
    found += [Span(m.start(), 2, m.end()) for m in _IP.finditer(text) if _is_ip(m[0])]
    found += [Span(m.start(), 3, m.end()) for m in _DIGITS.finditer(text) if _is_card(m[0])]
    found += [Span(m.start(), 4, m.end()) for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(found)


def telling_words(text: str, found: list[Span]) -> list[Word]:
    """All words with a digit or an ``@``."""
    words, at, end = [], 0, 0
    for m in _TELLING.finditer(text):
        start, stop = m.span()
        while at < len(found) and found[at].stop <= start:
            at += 1
        label, k = 0, at
        while k < len(found) and found[k].start < stop:
            if found[k].stop > start and not 0 < label < found[k].kind:
                label = found[k].kind
            k += 1
        core = m[0].strip(_EDGES)
        follows = bool(words) and not text[end:start].strip()
        start += len(m[0]) - len(m[0].lstrip(_EDGES))
        words.append(Word(start, start + len(core), core, label, follows))
        end = stop
    return words


def shape(word: str) -> str:
    """A word's look: letters as ``a``, up to three digits as ``9``, more with their
    number, and whether a number that could be a card or an address is one."""
    look = re.sub("[0-9]+", lambda m: "9" if len(m[0]) < 4 else f"9x{len(m[0])}", re.sub(r"[^\W\d_]+", "a", word))
    if _IP.fullmatch(word):
        return f"{look} {_is_ip(word)}"
    return f"{look} {_is_card(word)}" if _DIGITS.fullmatch(word) else look


def _keys(word: str) -> Iterator[str]:
    """Words with a key in common resemble each other."""
    name, at, _ = word.lower().partition("@")
    if len(name) > 4 and re.search(r"[^\W\d_]", name):
        yield name
    digits = _digits(word)
    if len(digits) > 6 and not at:
        yield "end " + digits[-7:]
        if len(digits) > 11:
            yield "begin " + digits[:8]


def _resembling(words: list[Word]) -> Iterator[tuple[int, int]]:
    """Ties between words that resemble each other: each is tied to one of them, if
    possible to one that a pattern found, not to all."""
    hubs: dict[str, int] = {}
    keyed = [(i, key) for i, word in enumerate(words) for key in _keys(word.text)]
    for i, key in keyed:
        if key not in hubs or (words[i].label and not words[hubs[key]].label):
            hubs[key] = i
    return ((hubs[key], i) for i, key in keyed if hubs[key] != i)


class Field(NamedTuple):
    """Logarithmic weights of the labels by word shape, and of pairs of neighbours."""

    shapes: dict[str, np.ndarray]
    neighbours: np.ndarray

    def labels(self, documents: list[list[Word]]) -> np.ndarray:
        """The likeliest label of every word of some documents."""
        words = [w for document in documents for w in document]
        unseen = np.log(PRIOR)
        nodes = np.array([self.shapes.get(shape(w.text), unseen) for w in words]).reshape(-1, LABELS)
        nodes = np.maximum(nodes, FLOOR)
        known = np.array([w.label for w in words], int)
        nodes[known > 0] = -1e4
        nodes[known > 0, known[known > 0]] = 0
        edges, first = [], 0
        for document in documents:
            edges += [(first + i - 1, first + i, 0) for i, w in enumerate(document) if w.follows]
            edges += [(first + i, first + j, 1) for i, j in set(_resembling(document))]
            first += len(document)
        return pass_messages(nodes, np.array(edges, int).reshape(-1, 3), [self.neighbours, TIE * np.eye(LABELS)])


def pass_messages(nodes: np.ndarray, edges: np.ndarray, weights: list[np.ndarray]) -> np.ndarray:
    """Loopy belief propagation over all edges (from, to, index of the weights) at once."""
    start, stop, kind = edges.T
    source, target = np.concatenate([start, stop]), np.concatenate([stop, start])
    pair = np.concatenate([np.array(weights)[kind], np.array(weights).transpose(0, 2, 1)[kind]])
    messages = np.zeros((len(source), LABELS))
    back = np.roll(np.arange(len(source)), len(start))
    for _ in range(ROUNDS):
        beliefs = nodes + np.column_stack(
            [np.bincount(target, m, len(nodes)) for m in messages.T]
        )
        without = (beliefs[source] - messages[back])[:, :, None] + pair
        new = np.logaddexp.reduce(without, axis=1)
        new -= new.max(1, keepdims=True)
        change = np.abs(new - messages).max(initial=0)
        messages = (messages + new) / 2
        if change < 1e-3:
            break
    return beliefs.argmax(1)


def _looked_at(texts: pa.Array) -> list[int]:
    return np.flatnonzero(pc.fill_null(pc.match_substring_regex(texts, "[0-9@]"), False)).tolist()


def _examples(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        seen: Counter = Counter()
        for i in _looked_at(part["text"]):
            text = part["text"][i].as_py()
            words = telling_words(text, written_in_full(text))
            follows = [w.follows for w in words] + [False]
            for i, word in enumerate(words):
                # The patterns read numbers side by side as one, so what they miss there may be anything.
                if word.label or not (follows[i] or follows[i + 1]):
                    seen[shape(word.text), word.label, words[i - 1].label if follows[i] else 0] += 1
        rows = [{"shape": s, "label": k, "before": b, "n": n} for (s, k, b), n in seen.items()]
        yield pa.RecordBatch.from_pylist(rows, _EXAMPLES)


def train(docs: DataFrame, sample_docs: int = SAMPLE_DOCS) -> Field:
    """Fit the field to about ``sample_docs`` documents, chosen by a hash of their text."""
    share = min(1.0, sample_docs / max(docs.count(), 1))
    chosen = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < int(share * (1 << 20))
    counted = docs.filter(chosen).select("text").mapInArrow(_examples, "shape string, label int, before int, n long")
    by_shape = counted.groupBy("shape").agg(
        *(F.sum(F.when(F.col("label") == k, F.col("n")).otherwise(0)).alias(f"n{k}") for k in range(LABELS)),
        F.sum("n").alias("n"),
    )
    shapes = {}
    for name, *seen, n in by_shape.orderBy(F.desc("n"), "shape").limit(MAX_SHAPES).collect():
        shapes[name] = np.log((np.array(seen) + PRIOR_WORDS * PRIOR) / (n + PRIOR_WORDS))
    # How much more often than by chance the word before one of a kind is of that kind too.
    label = np.zeros(LABELS)
    repeated = np.zeros(LABELS)
    for k, before, n in counted.groupBy("label", "before").agg(F.sum("n")).collect():
        label[k] += n
        repeated[k] += n * (k == before)
    ties = np.log((repeated + 1) / (label**2 / max(label.sum(), 1) + 1)).clip(0)
    ties[0] = 0
    return Field(shapes, np.diag(ties))


def _added(words: list[Word], labels: np.ndarray) -> list[Span]:
    """Spans of the words that only the field found; neighbours of one kind are one span."""
    spans: list[Span] = []
    open_span = False
    for word, label in zip(words, labels.tolist()):
        new = label > 0 and not word.label
        if new and open_span and word.follows and spans[-1].kind == label:
            spans[-1] = spans[-1]._replace(stop=word.stop)
        elif new:
            spans.append(Span(word.start, label, word.stop))
        open_span = new
    return spans


def _finder(shared):
    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            base: list[list[Span]] = [[] for _ in range(len(part))]
            added: list[list[Span]] = [[] for _ in range(len(part))]
            rows, documents = _looked_at(part["text"]), []
            for i in rows:
                text = part["text"][i].as_py()
                base[i] = written_in_full(text)
                documents.append(telling_words(text, base[i]))
            labels = shared.value.labels(documents) if rows else np.empty(0)
            ends = np.cumsum([0, *map(len, documents)])
            for i, words, start in zip(rows, documents, ends):
                added[i] = _added(words, labels[start : start + len(words)])
            columns = [
                pa.array([[{"kind": KINDS[s.kind - 1], "start": s.start, "stop": s.stop} for s in x] for x in spans], _SPAN_TYPE)
                for spans in (base, added)
            ]
            yield pa.record_batch([part["doc_id"], *columns], ["doc_id", "base", "added"])

    return find


def personal_data(docs: DataFrame, field: Field | None = None) -> DataFrame:
    """Spans of personal data in every text.

    Returns per row ``doc_id`` and two lists of spans, ordered by ``start``:
    ``base``, what the patterns find, and ``added``, what only the field finds.
    A span has a ``kind``, and ``start`` and ``stop`` in characters of the text
    (from 0, stop excluded). Null and empty texts have none. Rows that repeat an
    id are looked at each on its own.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    shared = docs.sparkSession.sparkContext.broadcast(field or train(texts))
    return texts.mapInArrow(_finder(shared), f"doc_id long, base {_SPANS}, added {_SPANS}")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in the documents table: how often the patterns find each kind,
    a hash of these places, and the places of everything found."""

    def listed(spans: Column) -> Column:
        place = F.transform(
            spans,
            lambda s: F.struct(
                s["start"].alias("start"),
                F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]).alias("rank"),
                F.concat_ws(":", s["kind"], s["start"], s["stop"]).alias("written"),
            ),
        )
        return F.array_join(F.transform(F.sort_array(place), lambda s: s["written"]), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return personal_data(read_documents(spark, tables_dir)).select(
        "doc_id",
        *map(number, KINDS),
        F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
        listed(F.concat("base", "added")).alias("spans"),
    )
