"""Compression of token ids in blocks: a range coder driven by mixed predictions of orders 0 to 2.

A block is cut into lanes, stretches of equal length that are coded side by
side, each by a range coder of its own. All lanes share one model, which starts
empty in every block and learns from every id, so a block can be read without
any other.

The model predicts an id in three ways: by the id that last followed the same
two ids, by the one that last followed the same id, and by how often each id has
occurred. How much each prediction counts is learned as well, separately for
each combination of how often the first two have lately been right.
"""

from __future__ import annotations

import numpy as np

# Ids of a full block. More ids give better predictions, fewer take less memory.
BLOCK_IDS = 1 << 20
# A lane has about this many ids, unless the block would need more than MOST_LANES.
LANE_IDS, MOST_LANES = 256, 4096
# Bits of precision of the weights and of the frequencies, and of the table of pairs.
WEIGHT_BITS, FREQUENCY_BITS, PAIR_BITS = 12, 18, 18
# Ids must be smaller than this.
MOST_IDS = 1 << 17

# What an id can be coded as, in the order in which the range is divided.
BY_PAIR, BY_ONE, BY_FREQUENCY, UNSEEN = range(4)
# A prediction is trusted from 0 to 3. It gains trust when right, loses half when
# wrong, and gives way to the id seen instead once it has one or none left. The
# tables are read at twice the trust, plus one if it was right.
_TRUST = np.array([0, 1, 0, 2, 1, 3, 1, 3])
_KEEP = np.array([0, 1, 0, 1, 1, 1, 1, 1])
# Bits by which an outcome splits the range again, to name the id itself.
_SPLIT = np.array([0, 0, FREQUENCY_BITS, FREQUENCY_BITS], np.uint64)
_NAMED = np.array([0, 0, 1, 1], np.uint64)
_WORD, _ONE = np.uint64(32), np.uint64(1)
_SMALL = np.uint64(1 << 32)


class _Model:
    """Predictions for the next id of every lane; writer and reader take it through the same states."""

    def __init__(self, lanes: int) -> None:
        # An entry is a predicted id, times four, plus the trust in it.
        self.ones = np.zeros(MOST_IDS, np.int64)
        self.pairs = np.zeros(1 << PAIR_BITS, np.int64)
        self.last, self.earlier = np.zeros((2, lanes), np.int64)
        self.counts = np.zeros(MOST_IDS, np.int64)
        self.outcomes = np.tile([2.0, 2.0, 1.0, 4.0], (32, 1))
        self.recent: list[tuple[np.ndarray, np.ndarray]] = []
        self.steps = 0
        # An id that has no frequency yet is named by its own value.
        self.kind = np.full(MOST_IDS, UNSEEN)
        self.start, self.width = np.arange(MOST_IDS, dtype=np.uint64), np.ones(MOST_IDS, np.uint64)
        self.id_at = np.zeros(1 << FREQUENCY_BITS, np.int64)
        self._refresh()

    def predict(self) -> None:
        self.pair = (self.last * 40503 + self.earlier * 10007) & ((1 << PAIR_BITS) - 1)
        self.by_pair, self.by_one = self.pairs[self.pair], self.ones[self.last]
        self.guess_pair, self.guess_one = self.by_pair >> 2, self.by_one >> 2
        self.state = (self.by_pair & 3) * 32 + (self.by_one & 3) * 8 + (self.guess_pair == self.guess_one) * 4

    def learn(self, ids: np.ndarray, coded: np.ndarray) -> None:
        """Take in the ids that followed. Where lanes meet in one entry of a table, the last lane counts."""
        self.recent.append((coded, ids))
        for table, at, entry, guess in (
            (self.pairs, self.pair, self.by_pair, self.guess_pair),
            (self.ones, self.last, self.by_one, self.guess_one),
        ):
            change = (entry & 3) * 2 + (guess == ids)
            table[at] = (ids + (guess - ids) * _KEEP[change]) * 4 + _TRUST[change]
        self.last, self.earlier = ids, self.last
        self.steps += 1
        # After 1, 2, 3, 4, 6, 8, 12, 16 steps and so on.
        if self.steps & (self.steps - 1) == 0 or (self.steps % 3 == 0 and (self.steps // 3) & (self.steps // 3 - 1) == 0):
            self._refresh()

    def _refresh(self) -> None:
        """Bring weights and frequencies up to date with the ids seen since the last time."""
        if self.recent:
            seen = np.bincount(np.concatenate([coded for coded, _ in self.recent]), minlength=self.outcomes.size)
            self.outcomes += seen.reshape(self.outcomes.shape)
            self.counts += np.bincount(np.concatenate([ids for _, ids in self.recent]), minlength=MOST_IDS)
            self.recent = []
            known = np.flatnonzero(self.counts)
            count = self.counts[known]
            width = 1 + count * ((1 << FREQUENCY_BITS) - len(known)) // count.sum()
            width[count.argmax()] += (1 << FREQUENCY_BITS) - width.sum()
            self.kind[known] = BY_FREQUENCY
            self.width[known] = width
            self.start[known] = np.cumsum(width) - width
            self.id_at = np.repeat(known, width)
        # Each outcome keeps a thousandth, so that it stays possible.
        share = self.outcomes / self.outcomes.sum(axis=1, keepdims=True)
        part = (4 + np.floor(share * ((1 << WEIGHT_BITS) - 16))).astype(np.uint64)
        part[:, UNSEEN] += (1 << WEIGHT_BITS) - part.sum(axis=1)
        self.part, self.edge = part.ravel(), (np.cumsum(part, axis=1) - part).ravel()

    def narrow(self, low: np.ndarray, size: np.ndarray, coded: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The part of each range that belongs to what was coded: a state plus its outcome."""
        unit = size >> np.uint64(WEIGHT_BITS)
        return low + unit * self.edge[coded], unit * self.part[coded]

    def name(self, low: np.ndarray, size: np.ndarray, outcome: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The part of each range that names the id, where the outcome alone doesn't."""
        named, unit = _NAMED[outcome], size >> _SPLIT[outcome]
        return low + unit * (self.start[ids] * named), unit * (_ONE + (self.width[ids] - _ONE) * named)


def _settle(low: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Lanes whose range has become smaller than a word; it is cut where it lies across the border of one."""
    done = np.flatnonzero(size < _SMALL)
    bottom, left = low[done], size[done]
    across = (bottom ^ (bottom + left)) >= _SMALL
    left[across] = (~bottom[across] + _ONE) & (_SMALL - _ONE)
    size[done] = left << _WORD
    return done


def _lanes(count: int) -> int:
    return max(1, min(MOST_LANES, count // LANE_IDS))


def compress(ids: np.ndarray) -> bytes:
    """One block: lengths of its lanes in words of 32 bits, then the words of each lane."""
    if not len(ids):
        return b""
    if int(ids.max()) >= MOST_IDS:
        raise ValueError(f"token ids must be below {MOST_IDS}")
    lanes = _lanes(len(ids))
    steps = -(-len(ids) // lanes)
    padded = np.zeros(lanes * steps, np.int64)
    padded[: len(ids)] = ids
    model = _Model(lanes)
    low, size = np.zeros(lanes, np.uint64), np.full(lanes, 2**64 - 1, np.uint64)
    owners, words = [], []
    for now in np.ascontiguousarray(padded.reshape(lanes, steps).T):
        model.predict()
        one = model.guess_one == now
        outcome = (model.kind[now] * ~one + one) * (model.guess_pair != now)
        coded = model.state + outcome
        low, size = model.name(*model.narrow(low, size, coded), outcome, now)
        done = _settle(low, size)
        ready = low[done]
        owners.append(done)
        words.append(ready >> _WORD)
        low[done] = ready << _WORD
        model.learn(now, coded)
    # The range is wider than a word, so one more word can name a point in it, with zeros behind.
    owners.append(np.arange(lanes))
    words.append((low + (_SMALL - _ONE)) >> _WORD)
    owner = np.concatenate(owners)
    length = np.bincount(owner, minlength=lanes).astype("<u4")
    stream = np.concatenate(words)[np.argsort(owner.astype(np.uint16), kind="stable")].astype("<u4")
    return length.tobytes() + stream.tobytes()


def decompress(block: bytes, count: int) -> np.ndarray:
    """The ``count`` ids of a block."""
    if not count:
        return np.empty(0, np.int64)
    lanes = _lanes(count)
    steps = -(-count // lanes)
    length = np.frombuffer(block, "<u4", lanes).astype(np.int64)
    stream = np.append(np.frombuffer(block, "<u4", offset=4 * lanes).astype(np.uint64), np.uint64(0))
    end = np.cumsum(length)
    at = end - length

    def read(which: np.ndarray) -> np.ndarray:
        place = at[which]
        at[which] = place + 1
        return stream[np.where(place < end[which], place, len(stream) - 1)]

    every = np.arange(lanes)
    code = (read(every) << _WORD) | read(every)
    model = _Model(lanes)
    low, size = np.zeros(lanes, np.uint64), np.full(lanes, 2**64 - 1, np.uint64)
    columns = np.empty((steps, lanes), np.int64)
    for now in columns:
        model.predict()
        unit, above = size >> np.uint64(WEIGHT_BITS), code - low
        outcome = sum((above >= unit * model.edge[model.state + k]).astype(np.int64) for k in (BY_ONE, BY_FREQUENCY, UNSEEN))
        coded = model.state + outcome
        low, size = model.narrow(low, size, coded)
        now[:] = model.guess_pair + (model.guess_one - model.guess_pair) * (outcome == BY_ONE)
        rest = np.flatnonzero(outcome >= BY_FREQUENCY)
        value = ((code[rest] - low[rest]) // (size[rest] >> np.uint64(FREQUENCY_BITS))).astype(np.int64)
        unseen = outcome[rest] == UNSEEN
        now[rest] = value * unseen + model.id_at[value] * ~unseen
        low, size = model.name(low, size, outcome, now)
        done = _settle(low, size)
        code[done] = (code[done] << _WORD) | read(done)
        low[done] <<= _WORD
        model.learn(now, coded)
    return columns.T.reshape(-1)[:count]
