"""Byte-level BPE: texts to token ids and back.

The vocabulary is a rank file (base64 token, rank per line).  Its path is
read once by the session that plans the job and its bytes travel with the
tasks, so executors need no copy of the file.

Within one piece of text (a match of the split pattern) the next merge is the
adjacent pair of lowest rank, leftmost on ties.  A segment tree over the byte
positions keeps that minimum at its root: a merge rewrites three leaves and
their ancestors, so a piece of n bytes takes O(n log n) whatever its length.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import os
import re
import sys
from array import array
from collections.abc import Iterator
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featurekit.sources.tables import read_table

RANK_FILE = "byte_bpe_50k.tiktoken"

# The split pattern that the rank file was made with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The same matches from the standard library's faster engine, for texts whose
# characters both class alike.
FAST_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+"""
)

# Pieces remembered per Python worker; the memory is dropped and refilled
# beyond this, which changes speed only.
MEMO_PIECES = 500_000
# Pieces up to this many bytes are encoded many at a time, each in its own row
# of an array of trees; longer ones have a tree to themselves.
ROW_BYTES = 64
# Texts are split and encoded in runs of about this many characters.
RUN_CHARS = 2_000_000

# Rows answered at once: the token ids of more would crowd a worker's memory.
BATCH_ROWS = 500

_NONE = 1 << 62


@functools.lru_cache(maxsize=1)
def classed_apart() -> tuple[re.Pattern, dict[int, str]]:
    """Characters that the standard library's engine does not class as the split
    pattern means them: a pattern that finds them in a text, and maybe others,
    and for each a stand-in of its true class.

    Engines know different versions of Unicode.  The classes that count are those
    of the tokenizer library, which are asked for here."""
    every = "".join(map(chr, chain(range(0xD800), range(0xE000, sys.maxunicode + 1))))
    single = {bytes([b]): b for b in range(256)}

    def library_members(pattern: str) -> str:
        found = tiktoken.Encoding("classes", pat_str=pattern, mergeable_ranks=single, special_tokens={})
        return bytes(found.encode_ordinary(every)).decode("utf-8")

    true, own = {}, {}
    for meant, used, stand_in in ((r"\p{L}", r"[^\W\d_]", "a"), (r"\p{N}", r"\d", "1"), (r"\s", r"\s", "\n")):
        true |= dict.fromkeys(library_members(meant), stand_in)
        own |= dict.fromkeys(re.findall(used, every), stand_in)
    # Characters of no class are symbols.
    apart = {ord(c): true.get(c, "\ufffd") for c in true.keys() | own.keys() if true.get(c) != own.get(c)}
    # A set of single characters is searched fast only up to U+FFFF, so all that
    # lie beyond are looked up.
    low = re.escape("".join(chr(c) for c in sorted(apart) if c < 0x10000))
    return re.compile(f"[{low}\U00010000-\U0010ffff]"), apart


class BytePairCodec:
    """Encodes and decodes with one rank table."""

    def __init__(self, rank_bytes: bytes, pattern: str = SPLIT_PATTERN):
        self.ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in (line.split() for line in rank_bytes.splitlines() if line.strip())
        }
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self._split = regex.compile(pattern).findall if pattern != SPLIT_PATTERN else None
        self._fast_split = re.compile(FAST_PATTERN).findall
        self.memo: dict[str, bytes] = {}
        self.byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        # Every way to cut a token into two tokens, as a sorted lookup table.
        find = self.ranks.get
        pairs = sorted(
            (left << 32 | right, rank)
            for token, rank in self.ranks.items()
            for cut in range(1, len(token))
            if (left := find(token[:cut])) is not None and (right := find(token[cut:])) is not None
        )
        self.pair_keys = np.array([key for key, _ in pairs], dtype=np.int64)
        self.pair_ranks = np.array([rank for _, rank in pairs], dtype=np.int64)

    def split(self, text: str) -> list[str]:
        """Matches of the split pattern."""
        if self._split:
            return self._split(text)
        apart, stand_ins = classed_apart()
        if not apart.search(text):
            return self._fast_split(text)
        # The pattern matches every character, so the pieces' lengths cut the text.
        ends = list(accumulate(map(len, self._fast_split(text.translate(stand_ins)))))
        return [text[start:end] for start, end in zip([0, *ends], ends)]

    def _merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of tokens joined, or -1."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == key, self.pair_ranks[at], -1)

    def encode_rows(self, pieces: list[bytes], width: int) -> list[bytes]:
        """Token ids (packed int32) of pieces of at most ``width`` bytes, a
        power of two.  All trees take their next merge in the same step."""
        n = len(pieces)
        lengths = np.array([len(p) for p in pieces])
        raw = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), dtype=np.uint8)
        # One more column than bytes: position ``length`` closes the chain.
        token = np.zeros((n, width + 1), dtype=np.int64)
        token[:, :width] = self.byte_ids[raw.reshape(n, width)]
        after = np.tile(np.arange(1, width + 2), (n, 1))
        before = np.tile(np.arange(-1, width), (n, 1))
        live = np.arange(width) < lengths[:, None]
        tree = np.full((n, 2 * width), _NONE, dtype=np.int64)
        rank = self._merged(token[:, : width - 1], token[:, 1:width])
        rank[~live[:, 1:]] = -1
        tree[:, width : 2 * width - 1] = np.where(rank < 0, _NONE, rank << 32 | np.arange(width - 1))
        level = width // 2
        while level:
            tree[:, level : 2 * level] = np.minimum(tree[:, 2 * level : 4 * level : 2], tree[:, 2 * level + 1 : 4 * level : 2])
            level //= 2
        rows = np.arange(n)
        while len(rows := rows[tree[rows, 1] != _NONE]):
            key = tree[rows, 1]
            i = key & 0xFFFFFFFF
            gone = after[rows, i]
            end = after[rows, gone]
            token[rows, i] = key >> 32
            after[rows, i] = end
            before[rows, end] = i
            live[rows, gone] = False
            tree[rows, width + gone] = _NONE
            rank = self._merged(token[rows, i], token[rows, end])
            tree[rows, width + i] = np.where((rank < 0) | (end >= lengths[rows]), _NONE, rank << 32 | i)
            left = before[rows, i]
            has = left >= 0
            some, left = rows[has], left[has]
            rank = self._merged(token[some, left], token[some, i[has]])
            tree[some, width + left] = np.where(rank < 0, _NONE, rank << 32 | left)
            row = np.concatenate([rows, rows, some])
            node = np.concatenate([gone, i, left]) + width
            for _ in range(width.bit_length() - 1):
                node >>= 1
                tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])
        packed = token[:, :width][live].astype(np.int32).tobytes()
        ends = np.concatenate([[0], 4 * np.cumsum(live.sum(axis=1))]).tolist()
        return [packed[a:b] for a, b in zip(ends, ends[1:])]

    def encode_long(self, piece: bytes) -> bytes:
        """Token ids (packed int32) of one piece of any length."""
        n = len(piece)
        find = self.ranks.get
        size = 1 << (n - 1).bit_length()
        # A leaf holds rank * 2^32 + position of the pair starting there, so
        # the smallest key is the lowest rank and, within it, the leftmost.
        tree = [_NONE] * (2 * size)
        for i in range(n - 1):
            rank = find(piece[i : i + 2])
            if rank is not None:
                tree[size + i] = rank << 32 | i
        for node in range(size - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

        def put(i: int, key: int) -> None:
            node = size + i
            tree[node] = key
            while node > 1:
                key = min(key, tree[node ^ 1])
                node >>= 1
                if tree[node] == key:
                    return
                tree[node] = key

        after = list(range(1, n + 2))  # start of the next live token
        before = list(range(-1, n))
        while tree[1] != _NONE:
            i = tree[1] & 0xFFFFFFFF
            gone = after[i]
            end = after[gone]
            after[i] = end
            before[end] = i
            put(gone, _NONE)
            rank = find(piece[i : after[end]]) if end < n else None
            put(i, _NONE if rank is None else rank << 32 | i)
            left = before[i]
            if left >= 0:
                rank = find(piece[left:end])
                put(left, _NONE if rank is None else rank << 32 | left)
        ids = array("i")
        i = 0
        while i < n:
            ids.append(self.ranks[piece[i : after[i]]])
            i = after[i]
        return ids.tobytes()

    def _learn(self, pieces: set[str]) -> None:
        """Encode the pieces into the memo."""
        by_width: dict[int, tuple[list[str], list[bytes]]] = {}
        for piece in pieces:
            data = piece.encode("utf-8")
            whole = self.ranks.get(data)
            if whole is not None:
                self.memo[piece] = whole.to_bytes(4, sys.byteorder)
            elif len(data) > ROW_BYTES:
                self.memo[piece] = self.encode_long(data)
            else:
                names, datas = by_width.setdefault(max(8, 1 << (len(data) - 1).bit_length()), ([], []))
                names.append(piece)
                datas.append(data)
        for width, (names, datas) in by_width.items():
            for at in range(0, len(names), 4096):
                self.memo.update(zip(names[at : at + 4096], self.encode_rows(datas[at : at + 4096], width)))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as packed int32; every match of the split
        pattern is encoded alone."""
        out: list[bytes] = []
        at = 0
        while at < len(texts):
            run, chars = [], 0
            while at < len(texts) and (not run or chars < RUN_CHARS):
                run.append(self.split(texts[at]))
                chars += len(texts[at])
                at += 1
            new = set(chain.from_iterable(run))
            if not new <= self.memo.keys():
                if len(self.memo) + len(new) > MEMO_PIECES:
                    self.memo.clear()
                self._learn(new - self.memo.keys())
            out.extend(b"".join(map(self.memo.__getitem__, pieces)) for pieces in run)
        return out

    def decode(self, ids) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.tokens.__getitem__, ids))


class RankFile:
    """Rank file bytes; workers build one codec per distinct content."""

    def __init__(self, data: bytes, pattern: str):
        self.data, self.pattern = data, pattern
        self.digest = hashlib.sha256(data + pattern.encode()).hexdigest()

    def __hash__(self) -> int:
        return hash(self.digest)

    def __eq__(self, other) -> bool:
        return self.digest == other.digest

    def codec(self) -> BytePairCodec:
        """The codec for this file, built once per process."""
        return _codec(self)


@functools.lru_cache(maxsize=2)
def _codec(file: RankFile) -> BytePairCodec:
    return BytePairCodec(file.data, file.pattern)


def load_ranks(path: str | None = None, pattern: str = SPLIT_PATTERN) -> RankFile:
    """The rank file at ``path``; by default the 50k file in the folder that
    the environment variable TOKENIZER_DIR names."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    with open(path, "rb") as file:
        return RankFile(file.read(), pattern)


def encode_texts(
    docs: DataFrame, ranks: RankFile, text: str = "text", into: str = "token_ids"
) -> DataFrame:
    """``docs`` with the token ids of column ``text`` in array column ``into``.

    A null text counts as empty and has no ids.  All other columns, rows and
    repeats are kept; a column already named ``into`` is replaced.  No
    shuffle: each text is encoded where it is read.
    """
    kept = [c for c in docs.columns if c != into]
    schema = T.StructType([docs.schema[c] for c in kept] + [T.StructField(into, T.ArrayType(T.IntegerType(), False))])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = ranks.codec()
        for batch in (b.slice(at, BATCH_ROWS) for b in batches for at in range(0, b.num_rows, BATCH_ROWS)):
            ids = codec.encode([value or "" for value in batch.column(kept.index(text)).to_pylist()])
            offsets = np.zeros(len(ids) + 1, dtype=np.int32)
            np.cumsum([len(x) // 4 for x in ids], out=offsets[1:])
            flat = np.frombuffer(b"".join(ids), dtype=np.int32)
            column = pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))
            yield pa.RecordBatch.from_arrays([*batch.columns, column], names=[*kept, into])

    return docs.select(*[F.col(f"`{c}`") for c in kept]).mapInArrow(encode, schema)


def decode_ids(ranks: RankFile):
    """A column function from token ids to the bytes they stand for."""

    @F.arrow_udf(T.BinaryType())
    def decode(ids: pa.Array) -> pa.Array:
        codec = ranks.codec()
        return pa.array([codec.decode(x.values.to_numpy().tolist()) for x in ids], type=pa.binary())

    return decode


def token_digests(docs: DataFrame, ranks: RankFile) -> DataFrame:
    """Per document: token count, digest of the ids in decimal joined by a
    space, and digest of the bytes decoded from the ids."""
    encoded = encode_texts(docs.select("doc_id", "text"), ranks).select("doc_id", "token_ids")
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(decode_ids(ranks)("token_ids"), 256).alias("decoded_sha256"),
    )


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count and digests of every text of ``documents``."""
    return token_digests(read_table(spark, sf_dir, "documents"), load_ranks())
