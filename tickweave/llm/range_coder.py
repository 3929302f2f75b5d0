"""Range coder for a block of token ids, using an adaptive mix of order-0, order-1 and order-2 context models.

The block is split into lanes that are coded in lockstep, so each step is a few vectorized operations. Each lane has
its own coder state. All lanes share one model, which is reset for each block and updated only from ids already coded.
All arithmetic is exact, so the decoder reproduces the encoder's predictions on any machine.

Binary layout (little-endian): the header, a 16-bit word count per lane, then the 32-bit words of each lane.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

# Header fields: magic, checksum of all subsequent bytes, checksum of the ids, id count, alphabet size.
_HEADER = struct.Struct("<4sIIII")
_MAGIC = b"TWR1"
_CHECKSUM_START_OFFSET = 8

_IDS_PER_LANE = 512
_WORD_BITS = 32
_MIN_RANGE = 1 << 31
_FREQUENCY_BITS = 20
_WEIGHT_BITS = 8
_PRECISION = _FREQUENCY_BITS + _WEIGHT_BITS
_PAIR_SLOTS, _PAIR_FACTOR = 1 << 16, 40_503
_NUM_GATES = 32

MAX_ALPHABET = 1 << (_FREQUENCY_BITS - 1)


class CorruptBlock(ValueError):
    """Raised when a block is truncated or fails an integrity check."""


def ids_crc32(ids: np.ndarray) -> int:
    """Return the CRC-32 of the ids serialized as little-endian unsigned 32-bit integers."""
    return zlib.crc32(np.ascontiguousarray(ids, "<u4"))


class _Mixer:
    """Context-mixing model: P(id) = w0 * frequency(id) + w1 * [id == order-1 guess] + w2 * [id == order-2 guess].

    Each context predicts its most frequent recent successor and keeps a saturating confidence counter from 0 to 3.
    The two counters, and whether the predictions agree, select a weight set that adapts to its observed hit counts.
    """

    def __init__(self, alphabet_size: int, num_lanes: int) -> None:
        self._counts = np.zeros(alphabet_size, np.int64)
        self._hits = np.tile(np.array([8, 1, 1, 0], np.int64), _NUM_GATES)
        self._cells = np.zeros(alphabet_size + _PAIR_SLOTS, np.int32)
        self._slots = np.repeat([[0], [alphabet_size]], num_lanes, axis=1)
        self._previous = np.zeros(num_lanes, np.int32)
        self._steps = 0
        self._refresh()

    def predict(self) -> None:
        """Look up the predictions and mixing weights for each lane's next id."""
        self._held = _gather(self._cells, self._slots)
        self._guess, self._confidence = self._held >> 2, self._held.astype(np.int8) & 3
        guesses_agree = self._guess[0] == self._guess[1]
        self._gate = (
            self._confidence[0] * 8
            + self._confidence[1] * 2
            + guesses_agree.view(np.int8)
        )
        self._mass = _gather(self._masses, self._gate)
        self._unit = (1 << _WEIGHT_BITS) - (_sum_pair(self._mass) >> _FREQUENCY_BITS)

    def id_at(self, targets: np.ndarray) -> np.ndarray:
        """Return the id whose cumulative frequency interval contains each lane's target value."""
        if self._id_by_frequency is None:
            ids = np.arange(
                len(self._counts), dtype=np.min_scalar_type(len(self._counts))
            )
            self._id_by_frequency = np.repeat(ids, self._frequency)
        guess_offsets = targets - self._unit * _gather(self._below, self._guess)
        is_swapped = self._guess[1] < self._guess[0]
        guess_offsets[0] -= self._mass[1] * is_swapped
        guess_offsets[1] -= self._mass[0] * ~is_swapped
        order0_targets = targets - _sum_pair(
            np.minimum(guess_offsets, self._mass) * (guess_offsets > 0)
        )
        return _gather(
            self._id_by_frequency, (order0_targets / self._unit).astype(np.intp)
        )

    def advance(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and size of each id's interval out of 2 ** _PRECISION, then update the model."""
        indices = ids.astype(np.intp)
        is_hit = self._guess == ids
        start = self._unit * _gather(self._below, indices) + _sum_pair(
            self._mass * (self._guess < ids)
        )
        size = self._unit * _gather(self._frequency, indices) + _sum_pair(
            self._mass * is_hit
        )

        is_miss = ~is_hit
        is_replaceable = self._confidence == 0
        confidence_delta = (is_hit & (self._confidence < 3)).view(np.int8) - (
            is_miss & ~is_replaceable
        ).view(np.int8)
        self._held += (is_miss & is_replaceable) * (
            (ids << 2) - self._held
        ) + confidence_delta
        self._cells[self._slots.ravel()] = self._held.ravel()
        self._slots[0] = indices
        self._slots[1] = (
            (self._previous * _PAIR_FACTOR + ids) & (_PAIR_SLOTS - 1)
        ) + len(self._counts)
        self._previous = ids
        self._steps += 1
        if self._steps <= _IDS_PER_LANE // 2:
            outcome = (
                self._gate * 4 + is_hit[1].view(np.int8) * 2 + is_hit[0].view(np.int8)
            )
            self._hits += np.bincount(outcome, minlength=len(self._hits))
            np.add.at(self._counts, indices, 1)
            if self._steps.bit_count() == 1:
                self._refresh()
        return start, size

    def _refresh(self) -> None:
        """Rebuild the frequencies and weights from the counts. Called whenever the number of ids counted doubles."""
        frequency_budget = (1 << _FREQUENCY_BITS) - len(self._counts)
        unseen_estimate = 1 + np.count_nonzero(self._counts == 1)
        frequency = (
            self._counts * frequency_budget // (self._counts.sum() + unseen_estimate)
        )
        frequency += ((1 << _FREQUENCY_BITS) - frequency.sum()) // len(frequency)
        self._frequency = frequency.astype(np.int32)
        self._below = (np.cumsum(frequency) - frequency).astype(np.int32)
        self._id_by_frequency = None
        misses, order1_hits, order2_hits, both_hits = self._hits.reshape(
            _NUM_GATES, 4
        ).T
        hit_scores = np.stack(
            [2 * order1_hits + both_hits, 2 * order2_hits + both_hits]
        )
        weights = (hit_scores << _WEIGHT_BITS) // (
            2 * (misses + order1_hits + order2_hits + both_hits)
        )
        self._masses = (weights << _FREQUENCY_BITS).astype(np.int32)


def encode_block(ids: np.ndarray, alphabet_size: int) -> bytes:
    """Encode ids in the range ``[0, alphabet_size)`` as an independently decodable block."""
    if (
        not 0 < alphabet_size <= MAX_ALPHABET
        or ids.min(initial=0) < 0
        or ids.max(initial=0) >= alphabet_size
    ):
        raise ValueError(f"ids must lie in an alphabet of 1 to {MAX_ALPHABET} values")
    num_lanes, num_steps = _lane_shape(len(ids))
    columns = (
        np.pad(ids.astype(np.int32), (0, num_lanes * num_steps - len(ids)))
        .reshape(num_lanes, num_steps)
        .T.copy()
    )
    mixer = _Mixer(alphabet_size, num_lanes)
    low = np.zeros(num_lanes, np.int64)
    width = np.full(num_lanes, np.iinfo(np.int64).max)
    word_sums = np.zeros((num_steps + 2, num_lanes), np.int64)
    word_counts = np.ones(num_lanes, np.int64)
    for column in columns:
        mixer.predict()
        start, size = mixer.advance(column)
        width >>= _PRECISION
        low += width * start
        width *= size
        renorm_lanes = np.flatnonzero(width < _MIN_RANGE)
        word_indices = word_counts[renorm_lanes]
        word_sums.ravel()[word_indices * num_lanes + renorm_lanes] = low[renorm_lanes]
        word_counts[renorm_lanes] = word_indices + 1
        low[renorm_lanes] = 0
        width[renorm_lanes] <<= _WORD_BITS
    word_sums[word_counts, np.arange(num_lanes)] = low
    positions = np.arange(word_counts.max() + 1)
    words = _propagate_carries(
        word_sums[: len(positions)].T[positions <= word_counts[:, None]]
    )
    body = (word_counts + 1).astype("<u2").tobytes() + words.astype("<u4").tobytes()
    header_fields = (ids_crc32(ids), len(ids), alphabet_size)
    checksum = zlib.crc32(
        body,
        zlib.crc32(_HEADER.pack(_MAGIC, 0, *header_fields)[_CHECKSUM_START_OFFSET:]),
    )
    return _HEADER.pack(_MAGIC, checksum, *header_fields) + body


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block into ids, verifying the block checksum before decoding and the id checksum afterwards."""
    if len(block) < _HEADER.size:
        raise CorruptBlock("the block is cut off")
    magic, checksum, ids_checksum, num_ids, alphabet_size = _HEADER.unpack_from(block)
    if magic != _MAGIC or checksum != zlib.crc32(
        memoryview(block)[_CHECKSUM_START_OFFSET:]
    ):
        raise CorruptBlock("the block's bytes do not match their checksum")
    num_lanes, num_steps = _lane_shape(num_ids)
    word_counts = np.frombuffer(block, "<u2", num_lanes, _HEADER.size).astype(np.int64)
    words = np.frombuffer(block, "<u4", offset=_HEADER.size + 2 * num_lanes).copy()
    read_offsets = np.cumsum(word_counts) - word_counts + 2
    code = (
        words[read_offsets - 2].astype(np.int64) << _WORD_BITS | words[read_offsets - 1]
    )
    mixer = _Mixer(alphabet_size, num_lanes)
    width = np.full(num_lanes, np.iinfo(np.int64).max)
    columns = np.empty((num_steps, num_lanes), np.int32)
    for column in columns:
        mixer.predict()
        width >>= _PRECISION
        column[:] = mixer.id_at((code // width).astype(np.int32))
        start, size = mixer.advance(column)
        code -= width * start
        width *= size
        renorm_lanes = np.flatnonzero(width < _MIN_RANGE)
        word_indices = read_offsets[renorm_lanes]
        code[renorm_lanes] = code[renorm_lanes] << _WORD_BITS | words[word_indices]
        read_offsets[renorm_lanes] = word_indices + 1
        width[renorm_lanes] <<= _WORD_BITS
    ids = columns.T.ravel()[:num_ids]
    if ids_crc32(ids) != ids_checksum:
        raise CorruptBlock("the decoded ids do not match their checksum")
    return ids


def _gather(table: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``table[..., indices]`` using NumPy's fastest lookup. The indices must already be in bounds."""
    return table.take(indices, axis=-1, mode="wrap")


def _sum_pair(pair: np.ndarray) -> np.ndarray:
    return pair[0] + pair[1]


def _lane_shape(num_ids: int) -> tuple[int, int]:
    num_lanes = max(1, -(-num_ids // _IDS_PER_LANE))
    return num_lanes, -(-num_ids // num_lanes)


def _propagate_carries(word_sums: np.ndarray) -> np.ndarray:
    """Carry each word's overflow into the previous word. Each lane's leading zero word absorbs the final carry."""
    while (carry := word_sums >> _WORD_BITS).any():
        word_sums &= (1 << _WORD_BITS) - 1
        word_sums[:-1] += carry[1:]
    return word_sums
