"""Packing of training examples into sequences of a fixed length.

A sequence has three limits at once: tokens, segments (examples or parts of them), and
tokens that bear loss. Examples are placed by the dot-product heuristic for vector bin
packing: into the open sequence goes the example whose needs point most in the direction
of the room left, each limit weighted by how scarce it is overall.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankflow.llm.tokens import encoder, releasing
from bankflow.llm.words import by_size, own_copy

PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
          "loss_tokens long, sequence_id long, offset long")


@dataclass(frozen=True)
class Limits:
    """Most tokens, segments and loss-bearing tokens in one sequence."""

    tokens: int = 2048
    segments: int = 64
    loss_tokens: int = 2048


def place(sizes: np.ndarray, losses: np.ndarray, limits: Limits, cut: bool) -> Iterator[list[tuple[int, int, int]]]:
    """Yield sequences as lists of (example, start, length).

    The loss-bearing tokens of an example are its last ``losses``. Examples over a limit
    are always cut; with ``cut``, one more may be cut per sequence to fill it.
    """
    whole = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
    needs = np.array([max(sizes.sum(), 1), len(sizes), max(losses.sum(), 1)]) / whole
    weight = needs / needs.sum() / whole**2
    waiting: dict[tuple[int, int], list[tuple[int, int]]] = {}

    def wait(example: int, start: int) -> None:
        left = int(sizes[example]) - start
        waiting.setdefault((left, min(left, int(losses[example]))), []).append((example, start))

    def fitting(example: int, start: int, tokens: int, loss: int) -> int:
        """Tokens from ``start`` on that fit into the room left."""
        free = max(0, int(sizes[example] - losses[example]) - start)
        return min(int(sizes[example]) - start, tokens, free + loss)

    for example in range(len(sizes)):
        start = 0
        while True:
            left = int(sizes[example]) - start
            n = fitting(example, start, limits.tokens, limits.loss_tokens)
            if n == left and n < limits.tokens:
                break
            yield [(example, start, n)]
            start += n
            if start == sizes[example]:
                break
        if start < sizes[example]:
            wait(example, start)

    kinds = np.array(sorted(waiting), float).reshape(-1, 2)
    count = np.array([len(waiting[int(a), int(b)]) for a, b in kinds], np.int64)
    while count.any():
        if (count > 0).sum() * 2 < len(count):
            kinds, count = kinds[count > 0], count[count > 0]
        room, sequence = [limits.tokens, limits.segments, limits.loss_tokens], []
        while room[0] and room[1]:
            fits = (count > 0) & (kinds[:, 0] <= room[0]) & (kinds[:, 1] <= room[2])
            last = cut and room[1] == 1 and room[0] > 0
            if last or not fits.any():
                if not cut or not count.any() or not room[2]:
                    break
                fits = count > 0
            score = np.where(fits, kinds @ (weight * room)[[0, 2]], -1.0)
            k = int(score.argmax())
            key = int(kinds[k, 0]), int(kinds[k, 1])
            example, start = waiting[key].pop()
            count[k] -= 1
            n = fitting(example, start, room[0], room[2])
            sequence.append((example, start, n))
            loss = n - max(0, min(n, int(sizes[example] - losses[example]) - start))
            room = [room[0] - n, room[1] - 1, room[2] - loss]
            if start + n < sizes[example]:
                wait(example, start + n)
                rest = int(sizes[example]) - start - n
                rest = rest, min(rest, int(losses[example]))
                same = np.flatnonzero((kinds == rest).all(axis=1))
                if len(same):
                    count[same[0]] += 1
                else:
                    kinds, count = np.vstack([kinds, rest]), np.append(count, 1)
                break
        yield sequence


def halved(sequence: list[tuple[int, int, int]]) -> Iterator[list[tuple[int, int, int]]]:
    """Cut a sequence into ones whose lengths are powers of two, the longest first."""
    left = sum(n for _, _, n in sequence)
    parts = list(reversed(sequence))
    while left:
        room, part = 1 << (left.bit_length() - 1), []
        left -= room
        while room:
            example, start, n = parts.pop()
            part.append((example, start, min(n, room)))
            if n > room:
                parts.append((example, start + room, n - room))
            room -= part[-1][2]
        yield part


def pack(examples: DataFrame, tokenizer: str, end_id: int, limits: Limits = Limits(),
         cut: bool = True, context: str | None = None, block_tokens: int = 1 << 21, specials: bool = False) -> DataFrame:
    """Pack ``text`` of every row, followed by ``end_id``; returns a row per piece (PIECES).

    For instruction data, ``context`` names a column whose text comes first and bears no
    loss. With ``cut=False`` only examples over a limit are cut. Each task packs its own
    rows in blocks of about ``block_tokens``, so nothing is shuffled and memory is bounded
    (a single longer text is held whole). With ``cut``, all sequences are full but one a
    block, which is cut into powers of two, lengths that need no padding, unless other
    limits closed sequences early. Null texts count as empty, so their row holds just the
    end id; repeated rows are packed repeatedly; other columns are ignored. A special string
    in a text is ordinary text, or with ``specials`` gives its own id.
    """
    columns = ["doc_id", "text"] + (["context"] if context else [])
    rows = examples.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("text"),
                           *([F.col(context).alias("context")] if context else []))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoder(tokenizer)
        sequence = TaskContext.get().partitionId() << 33
        held: list[tuple] = []
        size = 0
        for batch in batches:
            for part in by_size(batch, "text"):
                ids, bounds = enc.encode(part.column("text"), end_id, specials)
                losses = np.diff(bounds)
                if "context" in columns:
                    before, first = enc.encode(part.column("context"), None, specials)
                    ids, bounds = _joined(before, first, ids, bounds)
                held.append((own_copy(part.column("doc_id")), ids, np.diff(bounds), losses))
                size += len(ids)
                if size >= block_tokens:
                    for out, sequence in _block(held, limits, cut, sequence):
                        yield out
                    held, size = [], 0
        if held:
            for out, sequence in _block(held, limits, cut, sequence):
                yield out

    return rows.mapInArrow(releasing(run, tokenizer), PIECES)


def _joined(a: np.ndarray, a_rows: np.ndarray, b: np.ndarray, b_rows: np.ndarray):
    rows = a_rows + b_rows
    out = np.empty(rows[-1], np.uint32)
    out[np.arange(len(a)) + np.repeat(b_rows[:-1], np.diff(a_rows))] = a
    out[np.arange(len(b)) + np.repeat(a_rows[1:], np.diff(b_rows))] = b
    return out, rows


def _block(held: list[tuple], limits: Limits, cut: bool, sequence: int):
    doc_id = pa.concat_arrays([h[0] for h in held])
    ids = np.concatenate([h[1] for h in held])
    sizes, losses = (np.concatenate([h[k] for h in held]) for k in (2, 3))
    first = np.cumsum(sizes) - sizes
    made: list[tuple[int, int, int, int, int]] = []
    tokens = 0

    def batch() -> pa.RecordBatch:
        example, start, length, number, offset = (np.array(x, np.int64) for x in zip(*made))
        ends = np.cumsum(length)
        flat = ids[np.arange(ends[-1]) + np.repeat(first[example] + start - ends + length, length)]
        free = np.clip(sizes[example] - losses[example] - start, 0, length)
        data = pa.Array.from_buffers(pa.binary(), len(made), [
            None, pa.py_buffer(np.append(0, 4 * ends).astype(np.int32)), pa.py_buffer(flat.astype("<u4"))])
        return pa.RecordBatch.from_arrays(
            [pc.take(doc_id, pa.array(example)), pa.array(start), pa.array(length), data,
             pa.array(sizes[example]), pa.array(length - free), pa.array(number), pa.array(offset)],
            names=[c.split()[0] for c in PIECES.split(", ")])

    for found in place(sizes, losses, limits, cut):
        filled = sum(n for _, _, n in found)
        for part in halved(found) if cut and filled < limits.tokens else [found]:
            offset = 0
            for example, start, n in part:
                made.append((example, start, n, sequence, offset))
                offset += n
            sequence += 1
            tokens += offset
        if tokens > 1 << 18:
            yield batch(), sequence
            made, tokens = [], 0
    if made:
        yield batch(), sequence
