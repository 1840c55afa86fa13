"""Closed-form deficit round-robin scheduling over token queues.

In each cycle every queue is credited its quantum, sends as many whole tokens as its credit covers,
and carries the deficit over (Shreedhar and Varghese, 1995). Since documents can be split anywhere,
a queue has sent ``floor(cycles * quantum)`` tokens after any number of cycles, capped at its total.
Each task can therefore compute the deficits carried over from earlier windows and partitions, and
position its documents exactly as a single sequential scheduler would.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tablewright.llm.batches import repeat_indices, run_start_mask


class Pieces(NamedTuple):
    """Token spans, each with a document index, offset in the document, length and stream position."""

    document: np.ndarray
    start: np.ndarray
    length: np.ndarray
    position: np.ndarray


@dataclass(frozen=True)
class RoundRobinScheduler:
    """Interleaves queues of ``totals`` tokens at ``quanta`` per cycle, from position ``origin``."""

    origin: int
    totals: np.ndarray
    quanta: np.ndarray

    def cut(
        self, queue: np.ndarray, offset: np.ndarray, size: np.ndarray, window: int
    ) -> Pieces:
        """Split documents of ``size`` tokens, at ``offset`` in their queue, into ordered pieces."""
        first_cycle = np.maximum(offset // self.quanta[queue] - 1, 0).astype(np.int64)
        last_cycle = ((offset + size) // self.quanta[queue] + 1).astype(np.int64)
        doc_idx, cycle_offset = repeat_indices(last_cycle - first_cycle + 1)
        queue = queue[doc_idx]
        cycle = first_cycle[doc_idx] + cycle_offset

        tokens_sent = self._sent(queue, cycle)
        begin = np.maximum(tokens_sent, offset[doc_idx])
        end = np.minimum(self._sent(queue, cycle + 1), (offset + size)[doc_idx])
        position = self.origin + begin - tokens_sent
        for queue_idx in range(len(self.totals)):
            position += self._sent(queue_idx, cycle + (queue_idx < queue))
        fields = (doc_idx, begin - offset[doc_idx], end - begin, position)
        return _split_at_windows(
            _join_adjacent(Pieces(*(field[end > begin] for field in fields))), window
        )

    def _sent(self, queue: np.ndarray | int, cycles: np.ndarray) -> np.ndarray:
        return np.minimum(
            (cycles * self.quanta[queue]).astype(np.int64), self.totals[queue]
        )


def _join_adjacent(pieces: Pieces) -> Pieces:
    """Merge pieces of the same document that are contiguous in the stream."""
    doc_idx, start, length, position = pieces
    run_starts = np.flatnonzero(
        run_start_mask(doc_idx) | run_start_mask(position - start)
    )
    merged_length = np.add.reduceat(length, run_starts)
    return Pieces(
        doc_idx[run_starts], start[run_starts], merged_length, position[run_starts]
    )


def _split_at_windows(pieces: Pieces, window: int) -> Pieces:
    doc_idx, start, length, position = pieces
    piece_idx, step = repeat_indices(
        (position + length - 1) // window - position // window + 1
    )
    window_start = (position[piece_idx] // window + step) * window
    begin = np.maximum(window_start, position[piece_idx])
    end = np.minimum(window_start + window, (position + length)[piece_idx])
    return Pieces(
        doc_idx[piece_idx],
        start[piece_idx] + begin - position[piece_idx],
        end - begin,
        begin,
    )
