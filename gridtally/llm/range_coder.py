"""An adaptive range coder for token ids.

Ids are cut into blocks, which are coded side by side, one id of each at a
time, so numpy does the work of a step for thousands of blocks at once.  They
share one model that learns from all ids coded so far.  It mixes three
predictions of an id: what mostly followed the same two ids, what mostly
followed the same id, and the frequencies of ids.  How far the first two are
trusted is learned from how often they were right.

The coder's numbers are whole and below 2 ** 53, so floats hold them exactly,
and any machine decodes what another has encoded.
"""

from __future__ import annotations

import numpy as np

BLOCK = 512
IDS = 1 << 16
#: Bits of the table of what follows two ids.
PAIR_BITS = 17
#: The most times in a row that count for a guess; they stand below the id in the tables of followers.
MOST, ID_SHIFT = 7, 3
#: Followers are learned at each of the first steps, then at every eighth, and trust at every 32nd.
FIRST_STEPS, FOLLOWERS_EVERY, TRUST_EVERY = 32, 8, 32
#: The sums of the shares of the guesses and of the frequencies.
SHARES, UNITS = 1 << 12, 1 << 19
#: A range below ``LEAST`` gets another word of the output, so it stays below ``LEAST * WORD``.
LEAST, WORD = float(1 << 32), float(1 << 16)

#: How a guess's count changes, by twice the count, plus one if the guess was right.
_CHANGE = np.array([[max(k - 1, 0) - k, min(k + 1, MOST) - k] for k in range(MOST + 1)], np.int32).ravel()


class _Model:
    """Divides the range of each block between the guess by two ids, the guess by one id, and all ids by frequency."""

    def __init__(self, blocks: int) -> None:
        self.followers = np.zeros(IDS, np.int32), np.zeros(1 << PAIR_BITS, np.int32)
        self.before = [np.zeros(blocks, np.int64), np.zeros(blocks, np.int64)]
        self.outcomes = np.tile(np.array([5, 5, 16]), (128, 1))
        self.seen = 64_000 // (np.arange(IDS) + 500)  # vocabularies list frequent ids first
        self.renewal = 1
        self._renew_trust()
        self._renew_frequencies()

    def _renew_trust(self) -> None:
        shares = self.outcomes[:, :2] * (SHARES - 12) // self.outcomes.sum(axis=1, keepdims=True) + 4
        shares[64:, 1] = 0  # both guesses are the same
        self.by_two, self.by_either = shares[:, 0] / SHARES, shares.sum(axis=1) / SHARES

    def _renew_frequencies(self) -> None:
        widths = self.seen * (UNITS - IDS) // self.seen.sum() + 1
        widths[0] += UNITS - widths.sum()
        self.widths, self.starts = widths.astype(np.float32), (np.cumsum(widths) - widths).astype(np.float32)
        self.id_of_unit = np.repeat(np.arange(IDS, dtype=np.uint16), widths)

    def divide(self, span: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Both guesses, the ends of their parts of the range, and a unit of the rest."""
        one, two = self.entries = [table[at] for table, at in zip(self.followers, self.before)]
        by_one, by_two = self.guesses = one >> ID_SHIFT, two >> ID_SHIFT
        same = (by_one == by_two).astype(np.int32)
        self.case = ((one & MOST) + ((two & MOST) << 3) + (same << 6)).astype(np.int64)
        end_two, end_one = np.floor(span * self.by_two[self.case]), np.floor(span * self.by_either[self.case])
        return by_two, by_one, end_two, end_one, np.floor((span - end_one) * (1 / UNITS))

    def learn(self, ids: np.ndarray, step: int, new: np.ndarray, outcome: np.ndarray) -> None:
        """``outcome`` is 0 where the guess by two ids was right, 1 for that by one id, else 2."""
        if step < FIRST_STEPS or step % FOLLOWERS_EVERY == 0:
            short = new.astype(np.int32)
            for table, at, entry, guess in zip(self.followers, self.before, self.entries, self.guesses):
                right, count = short == guess, entry & MOST
                replaced = count + right == 0
                table[at] = entry + _CHANGE[(2 * count + right).astype(np.int64)] + replaced * ((short << ID_SHIFT) - entry)
        if step < FIRST_STEPS or step % TRUST_EVERY == 0:
            self.outcomes -= self.outcomes >> 3
            self.outcomes += 16 * np.bincount(3 * self.case + outcome, minlength=3 * 128).reshape(128, 3)
            self._renew_trust()
        if step + 1 == self.renewal:
            self.seen += 16 * np.bincount(ids[self.renewal // 2:self.renewal].ravel(), minlength=IDS)
            self.renewal *= 2
            self._renew_frequencies()
        self.before = [new, (self.before[0] * 40503 + new * 150055) & ((1 << PAIR_BITS) - 1)]


class _Parts:
    """Start and size of the part of the range that each block's id has, picked from the three outcomes."""

    def __init__(self, blocks: int) -> None:
        self.every, self.blocks = np.arange(blocks), blocks
        self.starts, self.sizes = np.zeros((3, blocks)), np.zeros((3, blocks))

    def pick(self, model: _Model, outcome: np.ndarray, other: np.ndarray, span: np.ndarray, end_two: np.ndarray,
             end_one: np.ndarray, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        self.starts[1], self.starts[2] = end_two, end_one + unit * model.starts[other]
        self.sizes[0], self.sizes[1], self.sizes[2] = end_two, end_one - end_two, unit * model.widths[other]
        place = outcome * self.blocks + self.every
        return place, self.starts.take(place), self.sizes.take(place)


def encode_ids(ids: np.ndarray, block: int = BLOCK) -> tuple[np.ndarray, np.ndarray]:
    """16-bit words of all blocks end to end, and how many each block has.  Ids must be below 65,536."""
    if not len(ids):
        return np.zeros(0, np.uint16), np.zeros(0, np.int64)
    if ids.max() >= IDS:
        raise ValueError("ids of 65,536 and more do not fit this format")
    blocks, steps = -(-len(ids) // block), min(block, len(ids))
    filled = np.zeros(blocks * steps, np.uint16)
    filled[:len(ids)] = ids
    table = np.ascontiguousarray(filled.reshape(blocks, steps).T)
    model, parts = _Model(blocks), _Parts(blocks)
    low, span = np.zeros(blocks), np.full(blocks, LEAST * WORD - 1)
    words, at = np.zeros((2 * steps + 8) * blocks, np.uint32), np.arange(blocks)
    for step in range(steps):
        new = table[step].astype(np.int64)
        by_two, by_one, *ends = model.divide(span)
        missed = new != by_two
        outcome = missed.astype(np.int64) + (missed & (new != by_one))
        _, start, span = parts.pick(model, outcome, new, span, *ends)
        low += start
        while span.min() < LEAST:
            ready = span < LEAST
            word, more = np.floor(low * (1 / LEAST)), ready * (WORD - 1) + 1
            words[at] = word  # written over by the next one where the block is not ready
            at += ready * blocks
            low, span = (low - word * (ready * LEAST)) * more, span * more
        model.learn(table, step, new, outcome)
    for _ in range(3):
        word = np.floor(low * (1 / LEAST))
        words[at] = word
        at += blocks
        low = (low - word * LEAST) * WORD
    sizes = at // blocks
    most = int(sizes.max())
    words = words[:most * blocks].reshape(most, blocks).T[np.arange(most) < sizes[:, None]]
    while (over := np.flatnonzero(words >= IDS)).size:  # what a word has too much belongs to the one before it
        words[over] -= IDS
        words[over - 1] += 1
    return words.astype(np.uint16), sizes


def decode_ids(words: np.ndarray, sizes: np.ndarray, count: int, block: int = BLOCK) -> np.ndarray:
    """The ``count`` ids that :func:`encode_ids` was given."""
    if not count:
        return np.zeros(0, np.int64)
    blocks, steps = len(sizes), min(block, count)
    filled = np.zeros((blocks, max(int(sizes.max()), 3) + 1), np.uint16)
    filled[np.arange(filled.shape[1]) < sizes[:, None]] = words
    first, second, third = filled[:, :3].T.astype(float)
    words, at = filled.T.ravel(), np.arange(blocks) + 3 * blocks
    model, parts = _Model(blocks), _Parts(blocks)
    code, span = (first * WORD + second) * WORD + third, np.full(blocks, LEAST * WORD - 1)
    table, found = np.zeros((steps, blocks), np.uint16), np.zeros((3, blocks), np.int64)
    for step in range(steps):
        by_two, by_one, end_two, end_one, unit = model.divide(span)
        outcome = (code >= end_two).astype(np.int64) + (code >= end_one)
        other = model.id_of_unit.take(((code - end_one) / unit).astype(np.int64), mode="clip")
        found[0], found[1], found[2] = by_two, by_one, other
        place, start, span = parts.pick(model, outcome, found[2], span, end_two, end_one, unit)
        code, new = code - start, found.take(place)
        table[step] = new
        while span.min() < LEAST:
            ready = span < LEAST
            more = ready * (WORD - 1) + 1
            code, span = code * more + words.take(at, mode="clip") * ready, span * more
            at += ready * blocks
        model.learn(table, step, new, outcome)
    return table.T.ravel()[:count].astype(np.int64)
