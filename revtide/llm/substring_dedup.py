"""Removal of word sequences that an earlier place in the corpus already has.

Every window of 20 consecutive words must meet its copies. Sending each
window alone would multiply the text by 20, so windows travel together: a
window's minimiser is the least hash among the runs of four words inside it,
and consecutive windows with the same minimiser are packed into one string (a
super-k-mer) that is sent to the minimiser's bucket. Equal windows have equal
minimisers, so they meet there, where the windows are unpacked, sorted and
counted exactly. Minimisers are dealt first, without text: most occur once in
the corpus, and the strings around those need not travel.

Two things keep common passages from filling one bucket. Runs of words that
stand in many documents rank last as minimisers, so text next to a common
phrase is dealt by its own words. And of equal packed strings in one slice of
input only the earliest is sent; the later ones are repeats already.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revtide.llm.textscan import mix, ngrams, slices, text_bytes, tokens

WINDOW_WORDS = 20
RUN_WORDS = 4

# Runs of words in more than this share of documents rank last as minimisers.
COMMON_SHARE = 0.001
_SLOTS = 2**21

# Bytes of packed strings that a task unpacks at once, unless one bucket holds more.
UNPACK_BYTES = 8_000_000

_FIRST = -(2**63)  # a null doc_id stands before all others
_DOC = ["doc_id", "text_id"]  # text_id tells texts with the same doc_id apart
_KEYS = "bucket long, doc_id long, text_id int, start long"
_PACKED = "bucket long, doc_id long, text_id int, start long, stop long, words binary"
_SPANS = "doc_id long, text_id int, start long, stop long"


def common_runs(docs: DataFrame, run_words: int, share: float) -> np.ndarray:
    """Which of the hash slots hold runs of words that more than ``share`` of
    the documents have. At most (runs per document) / ``share`` slots are
    returned by each task, and one flag per slot in total."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, rows = np.zeros(_SLOTS, np.int32), 0
        for part in (s for b in batches for s in slices(b)):
            slots = (ngrams(tokens(part.column("text")).hashes, run_words) % np.uint64(_SLOTS)).astype(np.int64)
            seen += np.bincount(slots, minlength=_SLOTS).astype(np.int32)
            rows += part.num_rows
        often = np.flatnonzero(seen > max(1, rows * share))
        yield pa.RecordBatch.from_arrays([pa.array(often), pa.array(seen[often].astype(np.int64))], ["slot", "n"])

    total = docs.count()
    often = (
        docs.select("text").mapInArrow(run, "slot long, n long")
        .groupBy("slot").agg(F.sum("n").alias("n")).where(F.col("n") > max(10, total * share))
    )
    flags = np.zeros(_SLOTS, bool)
    flags[[r.slot for r in often.select("slot").collect()]] = True
    return np.packbits(flags)


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    size, out = 1, x
    while 2 * size <= width:
        out = np.minimum(out[: len(out) - size], out[size:])
        size *= 2
    keep = len(x) - width + 1
    return np.minimum(out[:keep], out[width - size : width - size + keep])


class _Runs:
    """The super-k-mers of a slice of documents: runs of windows with one minimiser."""

    def __init__(self, part: pa.RecordBatch, common: np.ndarray, window: int, run_words: int):
        self.tokens = t = tokens(part.column("text"))
        text, runs = t.text, ngrams(t.hashes, run_words)
        rank = (runs >> np.uint64(1)) | (common[(runs % np.uint64(_SLOTS)).astype(np.int64)].astype(np.uint64) << np.uint64(63))
        low = _sliding_min(rank, window - run_words + 1) if len(text) >= window else rank[:0]
        at = np.flatnonzero(text[: len(low)] == text[window - 1 : window - 1 + len(low)])
        new = np.ones(len(at), bool)
        new[1:] = (np.diff(at) != 1) | (low[at[1:]] != low[at[:-1]])
        opens = np.flatnonzero(new)
        self.first = at[opens]  # first and last window, by their first words
        self.last = at[np.append(opens[1:], len(at)) - 1] if len(at) else at
        self.row = text[self.first]
        self.start = self.first - t.first[self.row]
        self.bucket = low[self.first].view(np.int64)
        order = np.argsort(rank, kind="stable")
        again = (rank[order[1:]] == rank[order[:-1]]) & (np.diff(order) < window)
        self.echoes = np.unique(rank[order[1:][again]]).view(np.int64)  #: minimisers that come twice within a window


def _keys(part: pa.RecordBatch, runs: _Runs) -> pa.RecordBatch:
    """One row per super-k-mer, and two if copies may lie inside it."""
    rows = pa.array(np.append(np.arange(len(runs.row)), np.flatnonzero(np.isin(runs.bucket, runs.echoes))))
    columns = [pa.array(runs.bucket), *(part.column(c).take(pa.array(runs.row)) for c in _DOC), pa.array(runs.start)]
    return pa.RecordBatch.from_arrays([c.take(rows) for c in columns], ["bucket", *_DOC, "start"])


def _shared_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows in bucket order, those whose bucket has several."""
    held, held_shares = None, False  # the last row waits for the next one
    for b in batches:
        if b.num_rows == 0:
            continue
        rows = pa.Table.from_batches([b] if held is None else [*held.to_batches(), b])
        bucket = rows["bucket"].to_numpy()
        same = bucket[1:] == bucket[:-1]
        keep = np.append(held_shares, same[:-1]) | same if len(same) else same
        yield from rows.slice(0, len(same)).filter(pa.array(keep, pa.bool_())).to_batches()
        held, held_shares = rows.slice(len(same)), bool(same[-1]) if len(same) else False
    if held_shares:
        yield from held.to_batches()


def _pack(part: pa.RecordBatch, runs: _Runs, window: int) -> pa.RecordBatch:
    """The wanted packed strings of a slice of documents. Later copies of a
    string in the slice come without words: all their windows are repeats."""
    t = runs.tokens
    wanted = part.column("wanted")
    size = pc.fill_null(pc.list_value_length(wanted), 0).to_numpy(zero_copy_only=False)
    places = np.repeat(np.arange(len(size)), size) << 40 | wanted.flatten().to_numpy()
    some = np.flatnonzero(np.isin(runs.row << 40 | runs.start, places))
    first, last, row, start, bucket = (x[some] for x in (runs.first, runs.last, runs.row, runs.start, runs.bucket))
    doc = part.column("doc_id").to_numpy(zero_copy_only=False)[row]
    order = np.lexsort((start, doc))
    blob, words, earliest = t.raw.tobytes(), [None] * len(first), {}
    spans = (t.start[first[order]].tolist(), t.end[last[order] + window - 1].tolist())
    for i, d, p, a, b in zip(order.tolist(), doc[order].tolist(), start[order].tolist(), *spans):
        packed = blob[a:b]
        if earliest.setdefault(packed, (d, p)) == (d, p):
            words[i] = packed
    sent = np.array([w is not None for w in words], bool)
    return pa.RecordBatch.from_arrays(
        [
            pa.array(np.where(sent, bucket, mix(first.astype(np.uint64)).view(np.int64))),
            *(part.column(c).take(pa.array(row)) for c in _DOC),
            pa.array(start), pa.array(start + last - first + window), pa.array(words, pa.binary()),
        ],
        ["bucket", *_DOC, "start", "stop", "words"],
    )


def _repeats(rows: pa.Table, window: int) -> pa.RecordBatch:
    """Spans of the windows in whole buckets that also start at an earlier place."""
    known = rows.filter(pc.is_null(rows["words"]))
    rows = rows.filter(pc.is_valid(rows["words"])).combine_chunks()
    cols = {c: rows[c].to_numpy() for c in ("bucket", "doc_id", "text_id", "start")}
    words = pa.concat_arrays(rows["words"].chunks) if rows.num_rows else pa.array([], pa.binary())
    t = tokens(words)
    row = t.text
    keys = ngrams(t.hashes, window)
    whole = row[: len(keys)] == row[window - 1 : window - 1 + len(keys)]
    at = np.flatnonzero(whole)
    row, keys = row[at], keys[at] ^ mix(cols["bucket"].view(np.uint64))[row[at]]
    ordered = np.sort(keys)
    several = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if len(several):
        near = several[np.minimum(np.searchsorted(several, keys), len(several) - 1)]
        some = np.flatnonzero(near == keys)
    else:
        some = np.zeros(0, np.int64)
    doc, place = cols["doc_id"][row[some]], cols["start"][row[some]] + at[some] - t.first[row[some]]
    order = np.lexsort((place, doc, keys[some]))
    some, doc, place = some[order], doc[order], place[order]
    head = np.ones(len(some), bool)
    head[1:] = keys[some[1:]] != keys[some[:-1]]
    source = np.maximum.accumulate(np.where(head, np.arange(len(some)), 0))
    later = np.sort(some[(doc != doc[source]) | (place != place[source])])
    new = np.ones(len(later), bool)
    new[1:] = (np.diff(at[later]) != 1) | (row[later[1:]] != row[later[:-1]])
    opens = np.flatnonzero(new)
    first = later[opens]
    last = later[np.append(opens[1:], len(later)) - 1] if len(later) else later
    r = row[first]
    start = cols["start"][r] + at[first] - t.first[r]
    found = [cols["doc_id"][r], cols["text_id"][r], start, start + at[last] - at[first] + window]
    names = ["doc_id", "text_id", "start", "stop"]
    return pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate([known[c].to_numpy(), x])) for c, x in zip(names, found)], names
    )


def repeated_spans(docs: DataFrame, window: int = WINDOW_WORDS, run_words: int = RUN_WORDS) -> DataFrame:
    """Word ranges (doc_id, text_id, start, stop) covered by windows that also
    start earlier: in a smaller doc_id, or before in the same document. Ranges
    may overlap. ``docs`` has doc_id (never null), text_id and text."""
    flags = common_runs(docs, run_words, COMMON_SHARE)

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, _Runs]]:
        common = np.unpackbits(flags)
        for part in (s for b in batches for s in slices(b)):
            yield part, _Runs(part, common, window, run_words)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_keys(part, found) for part, found in runs(batches))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_pack(part, found, window) for part, found in runs(batches))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, limit = [], 0, UNPACK_BYTES
        for b in batches:
            held.append(b)
            size += b.nbytes
            if size < limit:
                continue
            rows = pa.Table.from_batches(held)
            bucket = rows["bucket"].to_numpy()
            whole = int(np.searchsorted(bucket, bucket[-1]))  # the last bucket may go on
            if whole:
                yield _repeats(rows.slice(0, whole), window)
            held = rows.slice(whole).to_batches()
            size = sum(x.nbytes for x in held)
            limit = max(UNPACK_BYTES, 2 * size)
        if held:
            yield _repeats(pa.Table.from_batches(held), window)

    wanted = (
        docs.mapInArrow(keys, _KEYS).repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_shared_keys, _KEYS)
        .groupBy(*_DOC).agg(F.collect_set("start").alias("wanted"))
    )
    packed = docs.join(wanted, _DOC).select(*_DOC, "text", "wanted").mapInArrow(pack, _PACKED)
    return packed.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(count, _SPANS)


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Each document without the words that stand earlier in the corpus.

    Words are runs of characters other than the space and U+0009 to U+000D. A
    word goes if a window of ``window`` words over it also starts earlier: in
    a document with a smaller doc_id, or before in the same document. All
    windows are judged on the texts as they came.

    Returns one row per row of ``docs``: doc_id, n_words, n_removed and text
    (the kept words joined by one space; empty for a null text). A null doc_id
    counts as smaller than any other. Rows that repeat a doc_id with the same
    text stay equal: neither is earlier than the other.
    """
    # Both joins below need the texts dealt by these columns; Spark shuffles them once.
    docs = docs.select(
        F.coalesce("doc_id", F.lit(_FIRST)).alias("doc_id"), F.hash("text").alias("text_id"), "text"
    )
    spans = repeated_spans(docs, window).groupBy(*_DOC).agg(F.collect_set(F.struct("start", "stop")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (s for b in batches for s in slices(b)):
            raw, ends = text_bytes(part.column("text"))
            blob, texts, counts, gone = raw.tobytes(), [], [], []
            for a, b, spans in zip(ends[:-1], ends[1:], part.column("spans").to_pylist()):
                words = blob[a:b].split()
                counts.append(len(words))
                if spans:
                    keep = np.ones(len(words), bool)
                    for s in spans:
                        keep[s["start"] : s["stop"]] = False
                    words = [words[i] for i in np.flatnonzero(keep)]
                gone.append(counts[-1] - len(words))
                texts.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(counts, pa.int64()), pa.array(gone, pa.int64()), pa.array(texts, pa.string())],
                ["doc_id", "n_words", "n_removed", "text"],
            )

    return (
        docs.join(spans, _DOC, "left")
        .select(F.nullif("doc_id", F.lit(_FIRST)).alias("doc_id"), "text", "spans")
        .mapInArrow(cut, "doc_id long, n_words long, n_removed long, text string")
    )
