"""Chat transcripts as training text, with a token mask for what the assistant says.

A conversation is rendered whole and encoded once with character offsets. The
spans of the assistant's texts are then looked up among the token offsets by
binary search, so no turn is encoded on its own and the mask cannot drift.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
FORMATTED = "conv_id bigint, text string, input_ids array<int>, loss_mask array<boolean>"
DIGEST = ("conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
          "formatted_chars bigint, n_tokens bigint")
_BATCH_CHARS = 500_000


def escape(text: str) -> str:
    """``text`` in which no control string occurs: ``<`` before bars gets one bar more."""
    return re.sub(r"<(\|+)", r"<|\1", text)


def unescape(text: str) -> str:
    return re.sub(r"<\|(\|+)", r"<\1", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation and the spans of the assistant's texts in it."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{START}{escape(role)}{MIDDLE}", escape(text)
        if role == "assistant":
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), spans


def parse(text: str) -> list[tuple[str, str]]:
    """The turns of a formatted conversation."""
    turns = [part.partition(MIDDLE) for part in text.replace(START, "").split(END)[:-1]]
    return [(unescape(role), unescape(body)) for role, _, body in turns]


def mask(offsets: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """True for the tokens that touch a span; tokens and spans in text order."""
    out = np.zeros(len(offsets), bool)
    if len(offsets) and spans:
        starts, ends = np.array(spans).T
        first = np.searchsorted(offsets[:, 1], starts, "right")
        last = np.searchsorted(offsets[:, 0], ends, "left")
        for a, b in zip(first, last):
            out[a:b] = True
    return out


def _tokenizer(path: str):
    from tokenizers import AddedToken, Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.add_special_tokens([AddedToken(x, normalized=False, special=True) for x in (START, MIDDLE, END)])
    return tokenizer


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[tuple[str, str]]]]:
    """Whole conversations from rows in order, whatever the batches' borders."""
    current, turns = None, []
    for batch in batches:
        columns = (batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))
        for conv, role, text in zip(*columns):
            if turns and conv != current:
                yield current, turns
                turns = []
            current = conv
            turns.append((role or "", text or ""))
    if turns:
        yield current, turns


def format_conversations(rows: DataFrame, tokenizer_path: str) -> DataFrame:
    """One row per conversation of ``rows`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``text`` is the formatted conversation, ``input_ids`` its tokens, and
    ``loss_mask`` is true for the tokens of the assistant's texts. The control
    strings are three tokens added after the tokenizer's own. Turns follow
    ``turn`` (null first), then role and text; repeated rows are repeated
    turns. Null roles and texts count as empty; rows with a null ``conv_id``
    form one conversation. Other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(tokenizer_path)

        def encoded(ids, texts, spans):
            tokens = tokenizer.encode_batch(texts, add_special_tokens=False)
            masks = [mask(np.array(t.offsets).reshape(-1, 2), s) for t, s in zip(tokens, spans)]
            return pa.RecordBatch.from_arrays([
                pa.array(ids, pa.int64()), pa.array(texts), pa.array([t.ids for t in tokens], pa.list_(pa.int32())),
                pa.array([m.tolist() for m in masks], pa.list_(pa.bool_())),
            ], ["conv_id", "text", "input_ids", "loss_mask"])

        held: tuple[list, list, list] = ([], [], [])
        size = 0
        for conv, turns in _conversations(batches):
            text, spans = render(turns)
            for column, value in zip(held, (conv, text, spans)):
                column.append(value)
            size += len(text)
            if size > _BATCH_CHARS:
                yield encoded(*held)
                held, size = ([], [], []), 0
        if held[0]:
            yield encoded(*held)

    in_order = rows.select("conv_id", "turn", "role", "text").repartition("conv_id").sortWithinPartitions(
        "conv_id", "turn", "role", "text")
    return in_order.mapInArrow(run, FORMATTED)


def conversation_digests(formatted: DataFrame, tokenizer_path: str) -> DataFrame:
    """What a reader of formatted conversations gets back, as counts and digests.

    The turns are parsed from the text. The text under the loss mask is decoded
    from the masked tokens, each run of them being one assistant text.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(tokenizer_path)
        for batch in batches:
            out = []
            for i in range(len(batch)):
                row = {name: column[i] for name, column in zip(batch.schema.names, batch.columns)}
                conv_id, text = row["conv_id"].as_py(), row["text"].as_py()
                turns = parse(text)
                ids = row["input_ids"].values.to_numpy()
                on = row["loss_mask"].values.to_numpy(zero_copy_only=False)
                borders = np.flatnonzero(np.diff(np.concatenate([[False], on, [False]]))).reshape(-1, 2)
                loss = "".join(unescape(tokenizer.decode(ids[a:b].tolist(), skip_special_tokens=False))
                               for a, b in borders)
                said = "".join(f"{role}\n{text}\n" for role, text in turns)
                out.append((conv_id, len(turns), hashlib.sha256(said.encode()).hexdigest(), len(loss),
                            hashlib.sha256(loss.encode()).hexdigest(), len(text), len(ids)))
            names = [c.split()[0] for c in DIGEST.split(", ")]
            kinds = [pa.string() if "sha256" in c else pa.int64() for c in names]
            columns = list(zip(*out)) or [[] for _ in names]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return formatted.mapInArrow(run, DIGEST)
