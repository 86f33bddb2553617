"""Chat turns as token ids with a loss mask.

A turn is assembled from segments: role and text are encoded separately, and
reserved ids that no text can produce mark where they begin and end.  Prefix
sums over the segment lengths give the mask, which covers the texts that a
model is to learn, and each turn's place in its conversation.

Control strings inside a role or text are escaped, so the formatted string
stays readable without the ids: a backslash follows their first character, and
one more if some are there already.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from featurekit.llm.bpe import BytePairCodec, RankFile

# The marks of this template, in the order of their reserved ids, which follow
# the vocabulary's own.
MARKS = ("<|turn|>", "<|text|>", "<|end|>")

# Strings that chat templates treat as control; all are escaped in texts.  Each
# holds its first character once, so two of them never overlap.
CONTROLS = (*MARKS, "<s>", "</s>", "[INST]", "[/INST]", "<|im_start|>", "<|im_end|>", "<|endoftext|>")

LEARNT_ROLE = "assistant"

BATCH_ROWS = 1000

_FOUND = re.compile("|".join(f"{re.escape(c[0])}\\\\*{re.escape(c[1:])}" for c in CONTROLS))
_ESCAPED = re.compile("|".join(f"{re.escape(c[0])}\\\\+{re.escape(c[1:])}" for c in CONTROLS))


def escape(text: str) -> str:
    return _FOUND.sub(lambda m: m[0][0] + "\\" + m[0][1:], text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: m[0][0] + m[0][2:], text)


def format_turns(turns: DataFrame, ranks: RankFile) -> DataFrame:
    """One row per turn: ``conv_id``, ``position`` in the conversation (from
    0), ``start`` (tokens before it), ``token_ids`` and ``loss_mask``.

    Turns are ordered by ``turn`` (null first), then role and text, so repeated
    turn numbers have a fixed order; every row is formatted, repeats included.
    A null role or text counts as empty.  Rows without ``conv_id`` form one
    conversation.
    """
    schema = T.StructType(
        [
            turns.schema["conv_id"],
            turns.schema["turn"],
            T.StructField("role", T.StringType()),
            T.StructField("text", T.StringType()),
            T.StructField("token_ids", T.ArrayType(T.IntegerType(), False)),
            T.StructField("loss_mask", T.ArrayType(T.BooleanType(), False)),
        ]
    )

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = ranks.codec()
        first = len(codec.ranks)
        turn, text, end = (np.array([first + i], dtype=np.int32) for i in range(3))
        for batch in (b.slice(at, BATCH_ROWS) for b in batches for at in range(0, b.num_rows, BATCH_ROWS)):
            roles = batch.column(2).to_pylist()
            parts = codec.encode([escape(x) for x in roles + batch.column(3).to_pylist()])
            parts = [np.frombuffer(p, dtype=np.int32) for p in parts]
            ids, masks = [], []
            for role, role_ids, text_ids in zip(roles, parts, parts[len(roles) :]):
                segments = [turn, role_ids, text, text_ids, end]
                edges = np.cumsum([len(s) for s in segments])
                place = np.arange(edges[-1])
                ids.append(np.concatenate(segments))
                masks.append((place >= edges[2]) & (place < edges[3]) & (role == LEARNT_ROLE))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(ids, pa.list_(pa.int32())), pa.array(masks, pa.list_(pa.bool_()))],
                names=schema.names,
            )

    filled = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    order = "PARTITION BY conv_id ORDER BY turn, role, text ROWS UNBOUNDED PRECEDING"
    return filled.mapInArrow(assemble, schema).selectExpr(
        "conv_id",
        f"count(*) OVER ({order}) - 1 AS position",
        f"sum(size(token_ids)) OVER ({order}) - size(token_ids) AS start",
        "token_ids",
        "loss_mask",
    )


def read_turn(codec: BytePairCodec, ids: np.ndarray, mask: np.ndarray) -> tuple[str, str, str, int]:
    """Role, text and learnt text of a formatted turn, and the length of the
    formatted string."""
    first = len(codec.ranks)
    turn, text, end = np.flatnonzero(ids >= first)
    assert (turn, end) == (0, len(ids) - 1) and (ids[[turn, text, end]] == first + np.arange(3)).all()
    string = lambda part: codec.decode(part.tolist()).decode("utf-8")
    role, body = string(ids[1:text]), string(ids[text + 1 : end])
    learnt = string(ids[mask])
    return unescape(role), unescape(body), unescape(learnt), sum(map(len, MARKS)) + len(role) + len(body)


def conversation_digests(turns: DataFrame, ranks: RankFile) -> DataFrame:
    """Per conversation, read back from its tokens: number of turns, digest of
    roles and texts, characters and digest of the text under the loss mask,
    and length of the formatted string.

    A conversation passes through its task turn by turn; none is held whole.
    """
    schema = T.StructType(
        [turns.schema["conv_id"]]
        + [
            T.StructField(name, T.StringType() if name.endswith("sha256") else T.LongType())
            for name in ("n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars")
        ]
    )

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = ranks.codec()
        conv, count, all_text, learnt_text, learnt_chars, chars = None, 0, None, None, 0, 0
        done = []

        def close() -> None:
            if count:
                done.append((conv, count, all_text.hexdigest(), learnt_chars, learnt_text.hexdigest(), chars))

        def rows() -> pa.RecordBatch:
            out = pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in done], schema=arrow)
            done.clear()
            return out

        for batch in batches:
            for conv_id, ids, mask in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                if not count or conv_id != conv:
                    close()
                    conv, count, learnt_chars, chars = conv_id, 0, 0, 0
                    all_text, learnt_text = hashlib.sha256(), hashlib.sha256()
                role, text, learnt, length = read_turn(
                    codec, ids.values.to_numpy(), mask.values.to_numpy(zero_copy_only=False)
                )
                all_text.update(f"{role}\n{text}\n".encode())
                learnt_text.update(learnt.encode())
                count, learnt_chars, chars = count + 1, learnt_chars + len(learnt), chars + length
            yield rows()
        close()
        yield rows()

    arrow = to_arrow_schema(schema)
    formatted = format_turns(turns, ranks).repartition("conv_id").sortWithinPartitions("conv_id", "position")
    return formatted.select("conv_id", "token_ids", "loss_mask").mapInArrow(digest, schema)
