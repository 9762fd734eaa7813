"""An adaptive range coder for token ids that mixes predictions of order 0 to 2.

The order-2 and order-1 contexts (the last two ids, the last id) each predict one next id; order 0
gives every id a share by how often it occurred. The three are mixed by how well they have done
lately, and the mixture drives arithmetic coding. A block is cut into lanes that advance together,
so one step codes an id of every lane, and all lanes teach the same model. Every block starts afresh
and carries a checksum, so it is read without the others and damage is noticed.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Callable

import numpy as np

MOST_LANES = 4096
LEAST_STEPS = 64

U = np.uint64
# Shares of order 0 are of 2^20, mixing weights of 2^8.
SHARES, WEIGHTS = 20, 8
PAIRS = 1 << 20
MIX_LAST, MIX_BEFORE, LOW_BITS = np.uint32(0x9E3779B1), np.uint32(0x85EBCA6B), np.uint32(PAIRS - 1)
TOP, BOTTOM, WORD, TOP_SHIFT = U(1 << 48), U(1 << 32), U(16), U(48)
HEAD = struct.Struct("<IIIIII")


class Mixture:
    """Predictions for all lanes, learned from the ids that all lanes have coded so far.

    Lookups clip where their places are valid anyway, which saves a check of each.
    """

    def __init__(self, vocabulary: int, lanes: int):
        if vocabulary >= 1 << (SHARES - 1):
            raise ValueError("the vocabulary is too large for the shares of single ids")
        self.vocabulary = vocabulary
        self.counts = np.zeros(vocabulary, dtype=np.int64)
        self.recent: list[np.ndarray] = []
        self.steps = 0
        # Per context four times the predicted id, plus 0 to 3 for how far it is trusted.
        self.after_one = np.zeros(vocabulary, dtype=np.int32)
        self.after_two = np.zeros(PAIRS, dtype=np.int32)
        # Per pair of trusts and agreement: how often order 2, order 1 and neither were right.
        self.right = np.tile(np.asarray([2, 1, 6], dtype=np.int64), (32, 1))
        self.last = self.before = np.zeros(lanes, dtype=np.int32)
        self.shares()

    def shares(self) -> None:
        """Cumulative shares of all ids by their counts; none is ever zero."""
        if self.recent:
            self.counts += np.bincount(np.concatenate(self.recent), minlength=self.vocabulary)
            self.recent = []
        free = (1 << SHARES) - self.vocabulary
        share = 1 + self.counts * free // max(1, int(self.counts.sum()))
        self.below = np.zeros(self.vocabulary + 1, dtype=np.int32)
        np.cumsum(share, out=self.below[1:])
        self.below[-1] = 1 << SHARES
        self.share = np.diff(self.below)
        # Which id holds each share, made when a block is decoded.
        self.owner: np.ndarray | None = None

    def predict(self) -> None:
        # Only the lowest bits of the products count, so they may overflow.
        self.pair = ((self.last.view(np.uint32) * MIX_LAST ^ self.before.view(np.uint32) * MIX_BEFORE) & LOW_BITS).view(np.int32)
        self.known_one, self.known_two = self.after_one.take(self.last, mode="clip"), self.after_two.take(self.pair, mode="clip")
        self.one, self.two = self.known_one >> 2, self.known_two >> 2
        self.trust_one, self.trust_two = self.known_one & 3, self.known_two & 3
        self.case = (self.trust_one << 3) + (self.trust_two << 1) + (self.one == self.two)
        most = (1 << WEIGHTS) - 2
        two, one, _ = (self.right * most // self.right.sum(1, keepdims=True)).astype(np.int32).T
        # Cases of odd number are those where both guess the same.
        one[1::2] = 0
        # The guesses' weights come as parts of the whole interval.
        weights = two << SHARES, one << SHARES, (1 << WEIGHTS) - one - two
        self.weight_two, self.weight_one, self.weight_none = (w.take(self.case, mode="clip") for w in weights)

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and size of each lane's id in the mixture of all three."""
        self.hit_one, self.hit_two = self.one == ids, self.two == ids
        start = self.weight_none * self.below.take(ids) + self.weight_one * (self.one < ids) + self.weight_two * (self.two < ids)
        return start, self.weight_none * self.share.take(ids) + self.weight_one * self.hit_one + self.weight_two * self.hit_two

    def find(self, points: np.ndarray) -> np.ndarray:
        """The id whose interval holds each lane's point."""
        one, two, none = self.one, self.two, self.weight_none
        two_first = two < one
        # Where the interval of each guess starts and ends; where both guess the same, order 1 has no weight.
        start_one = none * self.below.take(one, mode="clip") + self.weight_two * two_first
        start_two = none * self.below.take(two, mode="clip") + self.weight_one * (one < two)
        past_one = points >= start_one + none * self.share.take(one, mode="clip") + self.weight_one
        past_two = points >= start_two + none * self.share.take(two, mode="clip") + self.weight_two
        if self.owner is None:
            self.owner = np.repeat(np.arange(self.vocabulary, dtype=np.min_scalar_type(self.vocabulary)), self.share)
        # What lies beyond a guess is moved back by its weight. Numbers below 2^28 over numbers below 2^9
        # are exact enough as floats, and much faster.
        rest = points - self.weight_one * past_one - self.weight_two * past_two
        others = self.owner.take((rest / none).astype(np.int64), mode="clip")
        in_one, in_two = (points >= start_one) & ~past_one & (one != two), (points >= start_two) & ~past_two
        return np.where(in_two, two, np.where(in_one, one, others))

    def learn(self, ids: np.ndarray) -> None:
        """Take in the ids whose intervals were asked for last."""
        one, two = self.hit_one, self.hit_two
        outcome = np.where(two, 0, np.where(one, 1, 2))
        self.right += np.bincount(self.case * 3 + outcome, minlength=96).reshape(32, 3)
        if self.right.max() > 1 << 20:
            self.right = (self.right + 1) // 2
        fresh = ids << 2
        for after, context, known, trust, hit in (
            (self.after_one, self.last, self.known_one, self.trust_one, one),
            (self.after_two, self.pair, self.known_two, self.trust_two, two),
        ):
            after[context] = np.where(hit, known + (trust < 3), np.where(trust > 0, known - 1, fresh))
        self.before, self.last = self.last, ids
        self.recent.append(ids)
        self.steps += 1
        if self.steps % 16 == 0 or self.steps & (self.steps - 1) == 0:
            self.shares()


def narrowed(low: np.ndarray, width: np.ndarray) -> np.ndarray:
    """The lanes whose leading word is settled; a width that got too small is cut in place to settle it."""
    out = (low ^ (low + width)) < TOP
    small = np.flatnonzero((width < BOTTOM) & ~out)
    if len(small):
        width[small] = (~low[small] + U(1)) & (BOTTOM - U(1))
        out[small] = True
    return out


def settle(low: np.ndarray, width: np.ndarray, move: Callable[[np.ndarray], None]) -> None:
    """Shift settled words out of the lanes; ``move`` is told the lanes before each shift."""
    rows = np.flatnonzero(narrowed(low, width))
    while len(rows):
        move(rows)
        shifted, wider = low.take(rows) << WORD, width.take(rows) << WORD
        out = narrowed(shifted, wider)
        low[rows], width[rows] = shifted, wider
        rows = rows[out]


def encode_block(ids: np.ndarray, vocabulary: int) -> bytes:
    """Code one block of ids below ``vocabulary``; an empty block is a header only."""
    lanes = max(1, min(MOST_LANES, len(ids) // LEAST_STEPS))
    steps = -(-len(ids) // lanes)
    padded = np.zeros(lanes * steps, dtype=np.int32)
    padded[: len(ids)] = ids
    columns = np.ascontiguousarray(padded.reshape(lanes, steps).T)
    model = Mixture(vocabulary, lanes)
    low, width = np.zeros(lanes, U), np.full(lanes, ~U(0))
    words = np.zeros((lanes, 4 * steps + 8), dtype="<u2")
    flat, first = words.reshape(-1), np.arange(lanes) * words.shape[1]
    place = first.copy()

    def put(rows: np.ndarray) -> None:
        at = place.take(rows)
        flat[at] = low.take(rows) >> TOP_SHIFT
        place[rows] = at + 1

    for now in columns:
        model.predict()
        start, size = model.interval(now)
        width >>= U(SHARES + WEIGHTS)
        low += width * start.astype(U)
        width *= size.astype(U)
        model.learn(now)
        settle(low, width, put)
    for _ in range(4):
        put(np.arange(lanes))
        low <<= WORD
    used = place - first
    sizes = zlib.compress(used.astype("<u4").tobytes())
    body = words[np.arange(words.shape[1]) < used[:, None]].tobytes()
    check = zlib.crc32(ids.astype("<u4").tobytes())
    return HEAD.pack(len(ids), vocabulary, lanes, len(sizes), len(body), check) + sizes + body


def block_size(data: bytes, at: int) -> int:
    """Bytes of the block that begins at ``at``."""
    _, _, _, sizes, body, _ = HEAD.unpack_from(data, at)
    return HEAD.size + sizes + body


def decode_block(data: bytes, at: int = 0) -> np.ndarray:
    """The ids of the block that begins at ``at``; raises ValueError when it is damaged."""
    count, vocabulary, lanes, n_sizes, n_body, check = HEAD.unpack_from(data, at)
    at += HEAD.size
    used = np.frombuffer(zlib.decompress(data[at : at + n_sizes]), "<u4").astype(np.int64)
    words = np.frombuffer(data, "<u2", n_body // 2, at + n_sizes).astype(U)
    words = np.concatenate([words, np.zeros(8, U)])
    place = np.cumsum(used) - used
    steps = -(-count // lanes)
    model = Mixture(vocabulary, lanes)
    low, width, code = np.zeros(lanes, U), np.full(lanes, ~U(0)), np.zeros(lanes, U)
    for _ in range(4):
        code = code << WORD | words[place]
        place += 1

    def take(rows: np.ndarray) -> None:
        at = place.take(rows)
        code[rows] = code.take(rows) << WORD | words.take(at, mode="clip")
        place[rows] = at + 1

    columns = np.empty((steps, lanes), dtype=np.int32)
    last = (1 << (SHARES + WEIGHTS)) - 1
    for step in range(steps):
        model.predict()
        width >>= U(SHARES + WEIGHTS)
        now = model.find(np.minimum((code - low) // width, U(last)).astype(np.int32))
        start, size = model.interval(now)
        low += width * start.astype(U)
        width *= size.astype(U)
        model.learn(now)
        columns[step] = now
        settle(low, width, take)
    ids = columns.T.ravel()[:count].astype("<u4")
    if zlib.crc32(ids.tobytes()) != check:
        raise ValueError("a block of token ids is damaged")
    return ids
