"""Remove passages that an earlier document already holds, byte for byte.

Every string of ``WINDOW`` bytes that occurs in a document of smaller id is
removed, wherever it starts.  Strings are compared by sorting suffixes of many
pieces at once, column by column: each round puts one more symbol in front of
every piece and updates the order of the suffixes and the common prefixes of
neighbouring ones.  Equal strings stand in the same column, since pieces are
aligned at their anchors, so a round only sorts one suffix of each piece.

A text is cut so that equal strings meet: each window belongs to its anchor,
the smallest hash of the 16-byte strings inside it, and consecutive windows of
one anchor form a piece of at most ``WINDOW + RUN - 1`` bytes.  Pieces are thus
short, which bounds the rounds, and anchors deal them to tasks.  Anchors that
only one document has cannot repeat and are sorted out before any text moves.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurekit.llm.shingles import mix
from featurekit.sources.tables import read_table
from featurekit.storage import run_folder

WINDOW = 50
ANCHOR = 16
RUN = WINDOW - ANCHOR + 1  # anchors in a window, and most windows in a piece

# Text bytes per task, when anchors are compared and when pieces are sorted.
BUCKET_BYTES = 16 << 20
# Bytes of pieces sorted together, few enough for a processor's cache; pieces of
# one anchor are never parted.
SORT_BYTES = 256 << 10

# Documents packed together; larger packs compress better.
BATCH_ROWS = 4000

_LAST = np.iinfo(np.int64).max  # stands for a missing id: after all others


def _string_hashes(words: np.ndarray) -> np.ndarray:
    """The hash of each string of ``ANCHOR`` bytes, from the 8 bytes at each place."""
    return mix(words[..., :-8] * np.uint64(0x9E3779B97F4A7C15) + mix(words[..., 8:]))


def window_anchors(data: np.ndarray) -> np.ndarray:
    """The anchor of the window that starts at each byte."""
    if len(data) < WINDOW:
        return np.zeros(0, dtype=np.uint64)
    words = np.ndarray((len(data) - 7,), dtype="<u8", buffer=data, strides=(1,))
    low = _string_hashes(words)
    width = 1
    while 2 * width <= RUN:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    return np.minimum(low[: len(low) - (RUN - width)], low[RUN - width :])


def anchor_runs(anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First window and number of windows of each piece."""
    starts = np.flatnonzero(np.diff(anchors, prepend=~anchors[:1]))
    lengths = np.diff(starts, append=len(anchors))
    parts = -(-lengths // RUN)
    step = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    first = np.repeat(starts, parts) + step * RUN
    return first, np.minimum(np.repeat(starts + lengths, parts) - first, RUN)


def _aligned(pieces: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, ...]:
    """The windows of ``pieces`` (rows, right-aligned) set below each other so
    that every window has its anchor in column ``RUN - 1``.

    Returns the symbols, column by column, and for each row its piece, its first
    column, its number of windows and its first window.  A piece has a row for
    each place of its anchor, mostly one: a window belongs to the first in it.
    """
    count, width = pieces.shape
    start = width - lengths
    words = np.ndarray((count, width - 7), dtype="<u8", buffer=np.ascontiguousarray(pieces), strides=(width, 1))
    hashes = _string_hashes(words)
    hashes[np.arange(hashes.shape[1]) < start[:, None]] = np.iinfo(np.uint64).max
    piece, anchor = np.nonzero(hashes == hashes.min(axis=1)[:, None])
    anchor -= start[piece]
    first = np.zeros(len(piece), dtype=np.int64)
    again = np.flatnonzero(piece[1:] == piece[:-1]) + 1
    first[again] = anchor[again - 1] + 1
    windows = np.minimum(anchor, lengths[piece] - WINDOW) + 1 - first
    some = windows > 0
    piece, anchor, first, windows = piece[some], anchor[some], first[some], windows[some]
    left = first + RUN - 1 - anchor
    column = np.arange(width)[:, None]
    source = piece * width + start[piece] + anchor - (RUN - 1) + column
    inside = (column >= left) & (column < left + windows + WINDOW - 1)
    return np.where(inside, pieces.ravel().take(source, mode="clip") + np.uint8(1), np.uint8(0)), piece, left, windows, first


def repeated_windows(pieces: np.ndarray, lengths: np.ndarray, holder: np.ndarray) -> np.ndarray:
    """For each window of each piece (a row of ``pieces``, right-aligned), the
    smallest ``holder`` of a piece that contains the same window.

    Equal windows have their anchor at the same place, so they start in the same
    column once anchors stand below each other.  Each round sorts the suffixes
    that start in one column, from those of the column after it, and counts the
    prefix that each shares with the one above it up to ``WINDOW``.  Symbols are
    bytes plus one (0: no text); UTF-8 never uses byte 255.
    """
    symbols, piece, left, windows, first = _aligned(pieces, lengths)
    holders = holder[piece]
    order = np.arange(len(piece))
    common = np.zeros(len(piece) + 1, dtype=np.uint8)
    found = np.empty((RUN, len(piece)), dtype=np.int64)
    for column in range(len(symbols) - 1, -1, -1):
        symbol = symbols[column][order]
        step = np.argsort(symbol, kind="stable")
        symbol, order = symbol[step], order[step]
        # Putting a symbol in front keeps the order of suffixes that share it;
        # their common prefix is the least one on the way between them, plus one.
        least = np.minimum.reduceat(common, step + 1)[:-1]
        common[1:-1] = np.where(symbol[1:] == symbol[:-1], np.minimum(least + 1, WINDOW), 0)
        if column < RUN:
            starts = np.flatnonzero(common[:-1] < WINDOW)
            smallest = np.minimum.reduceat(holders[order], starts)
            found[column, order] = np.repeat(smallest, np.diff(starts, append=len(order)))
    low = np.full((len(pieces), RUN), _LAST)
    at = np.arange(RUN)[:, None]
    column, row = np.nonzero((at >= left) & (at < left + windows))
    low[piece[row], column - left[row] + first[row]] = found[column, row]
    return low


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (b.slice(at, BATCH_ROWS) for b in batches for at in range(0, b.num_rows, BATCH_ROWS))


def _bytes(column: pa.Array) -> Iterator[np.ndarray]:
    return (np.frombuffer(x.as_buffer() or b"", dtype=np.uint8) for x in column)


def _packed(buckets: np.ndarray, columns: list[np.ndarray]) -> Iterator[list]:
    """Rows (bucket, compressed columns...) of the entries of each bucket."""
    squeeze = zstandard.ZstdCompressor(level=1).compress
    order = np.argsort(buckets, kind="stable")
    edges = np.flatnonzero(np.diff(buckets[order], prepend=-1, append=-1)) if len(order) else []
    for a, b in zip(edges, edges[1:]):
        yield [int(buckets[order[a]]), *(squeeze(c[order[a:b]].tobytes()) for c in columns)]


def _unpacked(columns: list[pa.ChunkedArray], kinds: list[type]) -> list[np.ndarray]:
    """The packed ``columns`` of several rows, each joined to one array."""
    expand = zstandard.ZstdDecompressor().decompress
    return [np.concatenate([np.frombuffer(expand(x.as_buffer()), kind) for x in column]) for column, kind in zip(columns, kinds)]


def _by_row(rows: np.ndarray, values: np.ndarray, name: str) -> pa.Table:
    """One row per distinct entry of ``rows``, its ``values`` packed in column ``name``."""
    order = np.argsort(rows, kind="stable")
    edges = np.flatnonzero(np.diff(rows[order], prepend=-1, append=-1)) if len(rows) else np.zeros(1, dtype=np.int64)
    data = np.ascontiguousarray(values[order])
    width = data.dtype.itemsize * (data.shape[1] if data.ndim > 1 else 1)
    packed = pa.Array.from_buffers(pa.large_binary(), len(edges) - 1, [None, pa.py_buffer(edges * width), pa.py_buffer(data)])
    return pa.table({"row_id": rows[order][edges[:-1]], name: packed.cast(pa.binary())})


def _short(anchors: np.ndarray, buckets: int) -> np.ndarray:
    """What tells anchors of one bucket apart, in 32 bits.  Anchors that fall
    together only bring a few more pieces to be sorted."""
    return (anchors // np.uint64(buckets)).astype(np.uint32)


def shared_anchors(docs: DataFrame, buckets: int) -> DataFrame:
    """``row_id``, ``anchors``: the anchors of each row that other ids have."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            keys = [np.unique(window_anchors(data)) for data in _bytes(batch.column(2))]
            lengths = [len(k) for k in keys]
            rows, ids = (np.repeat(batch.column(i).to_numpy(zero_copy_only=False), lengths) for i in (0, 1))
            keys = np.concatenate(keys)
            out = list(_packed((keys % np.uint64(buckets)).astype(np.int64), [_short(keys, buckets), rows, ids]))
            columns = [pa.array([r[i] for r in out], t) for i, t in enumerate([pa.int32()] + [pa.binary()] * 3)]
            yield pa.RecordBatch.from_arrays(columns, names=["bucket", "keys", "rows", "ids"])

    def compare(table: pa.Table) -> pa.Table:
        keys, rows, ids = _unpacked(table.columns[1:], [np.uint32, np.int64, np.int64])
        order = np.argsort(keys)
        starts = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))
        spread = np.minimum.reduceat(ids[order], starts) < np.maximum.reduceat(ids[order], starts)
        some = order[np.repeat(spread, np.diff(starts, append=len(keys)))]
        return _by_row(rows[some], keys[some], "anchors")

    packed = docs.select("row_id", "order_id", "body").mapInArrow(emit, "bucket int, keys binary, rows binary, ids binary")
    found = packed.groupBy("bucket").applyInArrow(compare, "row_id long, anchors binary")
    return found.groupBy("row_id").agg(F.collect_list("anchors").alias("anchors"))


def covered_spans(docs: DataFrame, anchors: DataFrame, buckets: int) -> DataFrame:
    """``row_id``, ``spans``: packed (start, end) of bytes to remove; spans of
    one row may overlap."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            parts = []
            rows, ids = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            for row, doc, data, shared in zip(rows, ids, _bytes(batch.column(2)), batch.column(3).to_pylist()):
                keys = window_anchors(data)
                first, windows = anchor_runs(keys)
                some = np.isin(_short(keys[first], buckets), np.frombuffer(b"".join(shared), np.uint32))
                first, windows = first[some], windows[some]
                # Pieces end at the right edge of their row, zeros before them.
                size = windows + WINDOW - 1
                index = (first + size)[:, None] - np.arange(WINDOW + RUN - 1, 0, -1)
                text = np.where(index >= first[:, None], data[np.maximum(index, 0)], 0).astype(np.uint8)
                parts.append((keys[first], np.full(len(first), row), np.full(len(first), doc), first.astype(np.uint32), size.astype(np.uint8), text))
            columns = [np.concatenate(c) for c in zip(*parts)]
            out = list(_packed((columns[0] % np.uint64(buckets)).astype(np.int64), [_short(columns[0], buckets), *columns[1:]]))
            kinds = [pa.int32()] + [pa.binary()] * 6
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], k) for i, k in enumerate(kinds)], names=names)

    names = ["bucket", "keys", "rows", "ids", "starts", "sizes", "texts"]

    def sort(table: pa.Table) -> pa.Table:
        keys, rows, ids, starts, sizes, texts = _unpacked(
            table.columns[1:], [np.uint32, np.int64, np.int64, np.uint32, np.uint8, np.uint8]
        )
        width = WINDOW + RUN - 1
        texts = texts.reshape(-1, width)
        # Equal pieces are sorted once, for the smallest id among them.
        content = mix(keys.astype(np.uint64) + sizes)
        for column in np.ascontiguousarray(np.pad(texts, ((0, 0), (0, -width % 8)))).view(np.uint64).T:
            content = mix(content * np.uint64(0x9E3779B97F4A7C15) + column)
        _, first, which = np.unique(content, return_index=True, return_inverse=True)
        holder = np.full(len(first), _LAST)
        np.minimum.at(holder, which, ids)
        by_key = np.argsort(keys[first], kind="stable")
        low = np.full((len(first), RUN), _LAST)
        ends = np.flatnonzero(np.diff(keys[first[by_key]], append=~keys[first[by_key[-1:]]])) + 1
        at = 0
        while at < len(by_key):
            end = ends[max(np.searchsorted(ends, at + SORT_BYTES // width, side="right") - 1, np.searchsorted(ends, at, side="right"))]
            some = by_key[at:end]
            low[some] = repeated_windows(texts[first[some]], sizes[first[some]].astype(np.int64), holder[some])
            at = end
        out_rows, out_spans = [], []
        for a in range(0, len(ids), 100_000):
            part = slice(a, a + 100_000)
            gone = np.pad(low[which[part]] < ids[part, None], ((0, 0), (1, 1)))
            piece, edge = np.nonzero(gone[:, 1:] != gone[:, :-1])
            piece, begin, end = piece[::2], edge[::2], edge[1::2]
            out_rows.append(rows[part][piece])
            out_spans.append(np.column_stack([starts[part][piece] + begin, starts[part][piece] + end + WINDOW - 1]))
        return _by_row(np.concatenate(out_rows), np.concatenate(out_spans).astype(np.int64), "spans")

    pieces = docs.join(anchors, "row_id").select("row_id", "order_id", "body", "anchors").mapInArrow(
        emit, "bucket int, " + ", ".join(f"{n} binary" for n in names[1:])
    )
    found = pieces.groupBy("bucket").applyInArrow(sort, "row_id long, spans binary")
    return found.groupBy("row_id").agg(F.collect_list("spans").alias("spans"))


def remove_repeats(docs: DataFrame, text: str = "text") -> DataFrame:
    """``doc_id``, ``n_bytes``, ``kept`` (the bytes that stay) and ``removed``
    (start and end of each maximal removed run, in bytes) of every document.

    Texts are UTF-8 bytes, a null text none.  Rows that share an id count as one
    document and do not remove each other's text.  Rows without id come after
    all others and never cause a removal.
    """
    spark = docs.sparkSession
    body = F.coalesce(F.col(f"`{text}`"), F.lit("")).cast("binary")
    size = docs.agg(F.sum(F.octet_length(f"`{text}`"))).first()[0] or 0
    buckets = 8 + size // BUCKET_BYTES
    # Bucketed by row, so that texts are dealt once for the joins below.
    name = f"repeated_spans_{uuid.uuid4().hex}"
    numbered = docs.select(
        F.monotonically_increasing_id().alias("row_id"), "doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)).alias("order_id"), body.alias("body")
    )
    parts = max(buckets, int(spark.conf.get("spark.sql.shuffle.partitions")))
    files = numbered.repartition(parts, "row_id").write.bucketBy(parts, "row_id")
    files.option("path", f"{run_folder(spark, 'repeated_spans')}/texts").saveAsTable(name)
    texts = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # its name only: the files stay, and ``texts`` reads them
    spans = covered_spans(texts, shared_anchors(texts, buckets), buckets)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            kept, removed = [], []
            for data, found in zip(_bytes(batch.column(1)), batch.column(2).to_pylist()):
                edges = np.frombuffer(b"".join(found or []), np.int64).reshape(-1, 2)
                depth = np.zeros(len(data) + 1, dtype=np.int32)
                np.add.at(depth, edges[:, 0], 1)
                np.add.at(depth, edges[:, 1], -1)
                gone = np.cumsum(depth)[:-1] > 0
                runs = np.flatnonzero(np.diff(gone, prepend=False, append=False)).reshape(-1, 2)
                kept.append(data[~gone].tobytes())
                removed.append([{"start": a, "end": b} for a, b in runs.tolist()])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(d) for d in _bytes(batch.column(1))], pa.int64()), pa.array(kept, pa.binary()), pa.array(removed, span)],
                names=["doc_id", "n_bytes", "kept", "removed"],
            )

    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    kind = docs.schema["doc_id"].dataType.simpleString()
    joined = texts.join(spans, "row_id", "left").select("doc_id", "body", "spans")
    return joined.mapInArrow(cut, f"doc_id {kind}, n_bytes long, kept binary, removed array<struct<start:long,end:long>>")


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes of ``documents`` that earlier documents hold already."""
    return remove_repeats(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
