"""Closed-form deficit round-robin over token queues (Shreedhar and Varghese, SIGCOMM 1995).

In each round, every queue is credited its share of one window. It sends as many whole tokens as
its credit covers and carries the remainder (the deficit) into the next round. When a queue is
exhausted, its share is redistributed to the others. Credit is therefore piecewise linear in the
round number, so each task can compute the deficits for any round independently and partitions
stay consistent without coordination.
"""

import numpy as np

from tallywing.llm.arrays import expand_counts


class DeficitRoundRobin:
    """Schedule queues into windows, given their token `totals` and positive `weights`."""

    def __init__(self, totals: np.ndarray, weights: np.ndarray, window: int):
        self.totals, self.window = totals, window
        # A phase lasts until the next queue is exhausted.
        phases = []
        self.rounds = 0
        credit = np.zeros(len(totals))
        while (is_active := credit < totals).any():
            quanta = window * weights * is_active / weights[is_active].sum()
            phases.append((self.rounds, credit, quanta))
            num_rounds = int(
                np.ceil(((totals - credit)[is_active] / quanta[is_active]).min())
            )
            self.rounds = self.rounds + num_rounds
            credit = credit + num_rounds * quanta
        self._starts, self._credits, self._quanta = (
            np.array([phase[i] for phase in phases]) for i in range(3)
        )

    def sent(self, queues: np.ndarray | int, rounds: np.ndarray) -> np.ndarray:
        """Return the number of tokens each queue has sent before the given round."""
        phase = np.searchsorted(self._starts, rounds, "right") - 1
        accrued_credit = (rounds - self._starts[phase]) * self._quanta[phase, queues]
        credit = self._credits[phase, queues] + accrued_credit
        return np.minimum(credit.astype(np.int64), self.totals[queues])

    def round_of(self, queues: np.ndarray, token_offsets: np.ndarray) -> np.ndarray:
        """Return the round in which each token is sent, given its offset in its queue."""
        rounds = np.zeros(len(token_offsets), np.int64)
        for bit in reversed(range(self.rounds.bit_length())):
            rounds += (self.sent(queues, rounds + (1 << bit)) <= token_offsets) * (
                1 << bit
            )
        return rounds

    def position_of(self, queues: np.ndarray, token_offsets: np.ndarray) -> np.ndarray:
        """Return each token's position in the concatenated output windows."""
        rounds = self.round_of(queues, token_offsets)
        positions = token_offsets.copy()
        for other in range(len(self.totals)):
            positions += self.sent(other, rounds + (other < queues)) * (other != queues)
        return positions

    def sent_before(self, queues: np.ndarray, windows: np.ndarray) -> np.ndarray:
        """Count the tokens each queue sent before the given window, which may start mid-round."""
        windows, inverse = np.unique(windows, return_inverse=True)
        all_queues = np.arange(len(self.totals))
        window_starts = windows[:, None] * self.window
        rounds = np.zeros_like(window_starts)
        for bit in reversed(range(self.rounds.bit_length())):
            total_sent = self.sent(all_queues, rounds + (1 << bit)).sum(
                axis=1, keepdims=True
            )
            rounds += (total_sent <= window_starts) * (1 << bit)
        sent = self.sent(all_queues, rounds)
        turn_sizes = self.sent(all_queues, rounds + 1) - sent
        turn_starts = (
            sent.sum(axis=1, keepdims=True) + turn_sizes.cumsum(axis=1) - turn_sizes
        )
        return (sent + (window_starts - turn_starts).clip(0, turn_sizes))[
            inverse, queues
        ]

    def _stretches(
        self, queues: np.ndarray, doc_offsets: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return each contiguous run's document index, start, end and shift to output position."""
        first_rounds = self.round_of(queues, doc_offsets)
        num_turns = self.round_of(queues, doc_offsets + lengths - 1) - first_rounds + 1
        # A queue whose quantum is less than one token has more turns than tokens.
        docs, ordinals = expand_counts(np.minimum(num_turns, lengths))
        turn_starts = (
            self.sent(queues[docs], first_rounds[docs] + ordinals) - doc_offsets[docs]
        )
        starts = np.where(
            num_turns[docs] <= lengths[docs], turn_starts.clip(0), ordinals
        )
        shifts = self.position_of(queues[docs], doc_offsets[docs] + starts) - starts

        is_run_start = (ordinals == 0) | (shifts != np.roll(shifts, 1))
        docs = docs[is_run_start]
        starts = starts[is_run_start]
        shifts = shifts[is_run_start]
        ends = np.where(np.roll(starts, -1) == 0, lengths[docs], np.roll(starts, -1))
        return docs, starts, ends, shifts

    def cut(
        self, queues: np.ndarray, doc_offsets: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Split documents starting at `doc_offsets` in their queues at turn and window boundaries.

        Returns each segment's document index, offset in the document, length and output position.
        """
        docs, starts, ends, shifts = self._stretches(queues, doc_offsets, lengths)
        pos, ends = starts + shifts, ends + shifts
        runs, ordinals = expand_counts(
            (ends - 1) // self.window - pos // self.window + 1
        )
        bounds = (pos[runs] // self.window + ordinals) * self.window
        pos = np.maximum(pos[runs], bounds)
        ends = np.minimum(ends[runs], bounds + self.window)
        return docs[runs], pos - shifts[runs], ends - pos, pos


class NestedRoundRobin(DeficitRoundRobin):
    """Schedule sources within each queue of `outer` in proportion to their sizes.

    A queue's sources are the leaves of a binary tree. Each internal node splits its tokens between
    its two subtrees and carries the rounding error forward, so a source's deficit depends only on
    its ancestors. Source `n` belongs to `queues[n]`. For each ancestor from the root down,
    `sizes[n]` holds the token count of the source's subtree and `sibling_sizes[n]` that of the
    sibling subtree, negated if the sibling is scheduled first. Each round is exactly one window.
    """

    def __init__(
        self,
        outer: DeficitRoundRobin,
        queues: np.ndarray,
        sizes: np.ndarray,
        sibling_sizes: np.ndarray,
    ):
        self.window = outer.window
        self._outer = outer
        self._queues = queues
        is_second = sibling_sizes < 0
        sibling_sizes = np.abs(sibling_sizes)
        # Both subtrees round the smaller one's share, so their counts are consistent and monotonic.
        is_smaller = (sizes < sibling_sizes) | (sizes == sibling_sizes) & is_second
        fraction = np.minimum(sizes, sibling_sizes) / (sizes + sibling_sizes).clip(1)
        self._forks = list(zip(fraction.T, is_smaller.T, is_second.T))

    def _divide(
        self, sources: np.ndarray, sent: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Count the queue's `sent` tokens allocated to each source and to the sources before it."""
        preceding = np.zeros_like(sent)
        for fraction, is_smaller, is_second in self._forks:
            smaller_count = (sent * fraction[sources] + 0.5).astype(np.int64)
            allocated = np.where(
                is_smaller[sources], smaller_count, sent - smaller_count
            )
            sent, preceding = (
                allocated,
                preceding + (sent - allocated) * is_second[sources],
            )
        return sent, preceding

    def sent(self, sources: np.ndarray, rounds: np.ndarray) -> np.ndarray:
        """Return the number of tokens each source has sent before the given round."""
        return self._divide(
            sources, self._outer.sent_before(self._queues[sources], rounds)
        )[0]

    def round_of(self, sources: np.ndarray, token_offsets: np.ndarray) -> np.ndarray:
        """Return the round in which each token is sent, given its offset in its source."""
        pos = np.zeros(len(token_offsets), np.int64)
        for bit in reversed(range(int(self._outer.totals.max()).bit_length())):
            pos += (self._divide(sources, pos + (1 << bit))[0] <= token_offsets) * (
                1 << bit
            )
        return self._outer.position_of(self._queues[sources], pos) // self.window

    def position_of(self, sources: np.ndarray, token_offsets: np.ndarray) -> np.ndarray:
        """Return each token's position in its source's queue."""
        queues = self._queues[sources]
        rounds = self.round_of(sources, token_offsets)
        starts, ends = (
            self._outer.sent_before(queues, rounds + step) for step in (0, 1)
        )
        allocated, preceding = self._divide(sources, starts)
        return (
            starts
            + self._divide(sources, ends)[1]
            - preceding
            + token_offsets
            - allocated
        )

    def cut(
        self, sources: np.ndarray, doc_offsets: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Split documents at source turn boundaries, then at the outer schedule's boundaries."""
        docs, starts, ends, shifts = self._stretches(sources, doc_offsets, lengths)
        runs, offsets, lengths, positions = self._outer.cut(
            self._queues[sources[docs]], starts + shifts, ends - starts
        )
        return docs[runs], starts[runs] + offsets, lengths, positions
