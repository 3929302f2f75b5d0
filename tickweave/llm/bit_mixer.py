"""NumPy implementation of logistic context mixing.

Each byte is predicted bit by bit. Each context order hashes its preceding bytes to a slot of 16 cells, one per value of
the high nibble, and combines that hash with the high nibble to get a second slot for the low nibble. A slot's cell
counts give the odds of every bit on the path to each cell. All logits refer to the observed bit; because every stage is
an odd function of the logits, the probabilities of a bit's two values still sum to one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np

from tickweave.llm.numbering import (
    GOLDEN_RATIO_64,
    factorize,
    sort_by_key,
    is_run_start,
    sum_by_index,
    partial_deduplicate,
)

CELLS_PER_SLOT = 16
# Parallel arrays holding each window's history, next byte and occurrence count.
WindowCounts = tuple[np.ndarray, np.ndarray, np.ndarray]

_HISTORY_BYTES = 8
# Slots have no tag to detect hash collisions, so tables are oversized by this factor.
_HEADROOM = 8
# Cell indices across all tables must fit in 63 bits.
_MAX_SLOT_BITS = 56
_STRIDE = 256
_LANES = 24
_SLOT_BATCH_SIZE = 1 << 13
_CELL_BATCH_SIZE = 1 << 14
_LOGIT_STEP = 1 / 12
_PRIOR_COUNT = 0.4
_MAX_LOGIT = 12
_REFINER_BINS = 2 * _MAX_LOGIT + 1
_MIXER_RATE = 0.002
_REFINER_RATE = 0.002
_MAX_CHANGE = 0.05

# Mixer weights are selected by bit position and by the previous byte's class: letter, space, non-ASCII or other.
_NUM_BYTE_CLASSES = 4
_BYTE_CLASS_LOOKUP = np.uint8(
    [0 if chr(byte).isalpha() else 1 if byte <= 32 else 3 for byte in range(128)]
    + [2] * 128
)


@dataclass(frozen=True, eq=False)
class ContextWindows:
    """The distinct windows of one order. ``number`` maps each window of the highest order to its index here."""

    history: np.ndarray
    following: np.ndarray
    number: np.ndarray


@dataclass(frozen=True)
class ContextConfig:
    """Context orders (in bytes) and hash table sizes (``2 ** slot_bits`` slots, set globally or per order).

    A window is a byte together with its preceding history, up to the length of the highest order.
    """

    orders: tuple[int, ...] = (2, 3, 4, 6)
    slot_bits: int | tuple[int, ...] = 17

    def __post_init__(self) -> None:
        orders_valid = self.orders and all(
            1 <= order <= _HISTORY_BYTES for order in self.orders
        )
        if not orders_valid or not all(
            8 <= bits <= _MAX_SLOT_BITS for bits in self.table_bits
        ):
            raise ValueError(
                f"orders must lie in 1..{_HISTORY_BYTES} and slot_bits in 8..{_MAX_SLOT_BITS}"
            )

    @property
    def table_bits(self) -> list[int]:
        """The ``slot_bits`` of each order."""
        return np.broadcast_to(self.slot_bits, len(self.orders)).tolist()

    @property
    def cell_count(self) -> int:
        """The total number of cells across all tables."""
        return sum(CELLS_PER_SLOT << bits for bits in self.table_bits)

    def grown_for(self, slot_counts: Sequence[int]) -> ContextConfig:
        """Return a copy with tables large enough to keep collisions rare, given each order's distinct slot count."""
        required_bits = ((_HEADROOM * count).bit_length() for count in slot_counts)
        return replace(self, slot_bits=tuple(map(max, self.table_bits, required_bits)))

    def windows(
        self, texts: Sequence[bytes]
    ) -> tuple[list[ContextWindows], np.ndarray]:
        """Return each order's distinct windows and the highest-order window index at each padded stream position."""
        keys, histories = self._window_keys(texts)
        keys, window_indices = factorize(keys, self._key_mask)
        return self._by_order(*_split_keys(keys, histories)), window_indices

    def needed_cells(self, texts: Sequence[bytes]) -> Iterator[np.ndarray]:
        """Return the cells needed to score the texts, per order. The result may contain duplicates."""
        keys, histories = self._window_keys(texts)
        return self.cells(
            self._by_order(
                *_split_keys(partial_deduplicate(keys, self._key_mask), histories)
            )
        )

    def window_counts(self, texts: Sequence[bytes]) -> WindowCounts:
        """Count the occurrences of each distinct window in the texts, sorted by window."""
        keys, histories = self._window_keys(texts)
        keys = keys & self._key_mask
        keys.sort()
        run_starts = np.flatnonzero(is_run_start(keys))
        keys, counts = keys[run_starts], np.diff(run_starts, append=len(keys))
        return *_split_keys(keys, histories), counts

    def added_up(self, parts: Sequence[WindowCounts]) -> WindowCounts:
        """Merge partial window counts into totals, sorted by window."""
        history, next_bytes, counts = map(np.concatenate, zip(*parts, strict=True))
        keys, histories = self._as_keys(history, next_bytes.view(np.uint64))
        keys, key_indices = factorize(keys)
        sort_order = np.argsort(keys)
        return (
            *_split_keys(keys[sort_order], histories),
            sum_by_index(key_indices, counts, len(keys))[sort_order],
        )

    def cells(self, windows: Sequence[ContextWindows]) -> Iterator[np.ndarray]:
        """For each order, yield the interleaved high-nibble and low-nibble cell indices of its windows."""
        table_offset = 0
        for order, bits, order_windows in zip(
            self.orders, self.table_bits, windows, strict=True
        ):
            high, low = np.divmod(np.arange(256), CELLS_PER_SLOT)
            second_slot = (high + 1) * (GOLDEN_RATIO_64 >> 64 - bits | 1) & (
                1 << bits
            ) - 1
            cells = np.stack([high, second_slot << 4 | low], axis=1).take(
                order_windows.following, axis=0
            )
            slot_offsets = (
                _context_hash(order_windows.history, order) >> np.uint64(64 - bits)
            ).view(np.int64) << 4
            for nibble_cells in cells.T:
                nibble_cells ^= slot_offsets
            cells += table_offset
            yield cells.ravel()
            table_offset += CELLS_PER_SLOT << bits

    def slot_hashes(self, window_counts: WindowCounts) -> Iterator[np.ndarray]:
        """For each order, yield a uniform hash of every slot the windows would occupy in an unbounded table."""
        history, next_bytes, _ = window_counts
        for order in self.orders:
            hashes = _mix_hash(_context_hash(history, order))
            yield _mix_hash(
                np.append(
                    hashes, hashes + (next_bytes >> 4).view(np.uint64) + np.uint64(1)
                )
            )

    def cell_counts(
        self, window_counts: WindowCounts
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each order, yield the sorted cells that the windows map to and their hit counts."""
        history, next_bytes, counts = window_counts
        in_text = next_bytes != 255
        windows = self._by_order(history[in_text], next_bytes[in_text])
        counts = counts[in_text]
        for order_windows, cells in zip(windows, self.cells(windows), strict=True):
            yield sum_by_cell(
                cells,
                sum_by_index(
                    order_windows.number, counts, len(order_windows.following)
                ).repeat(2),
            )

    def count(self, texts: Sequence[bytes], counts: np.ndarray, step: int = 1) -> None:
        """Update ``counts`` in place, adding ``step`` each time a text hits a cell."""
        for cells, hits in self.cell_counts(self.window_counts(texts)):
            counts[cells] += step * hits

    def _by_order(
        self, history: np.ndarray, next_bytes: np.ndarray
    ) -> list[ContextWindows]:
        """Derive each order's windows from the next higher order, as lower orders have far fewer distinct windows."""
        max_order, *lower_orders = sorted(set(self.orders), reverse=True)
        windows = ContextWindows(
            history, next_bytes, np.arange(len(history), dtype=np.int32)
        )
        by_order = {max_order: windows}
        for order in lower_orders:
            history = windows.history & np.uint64(256**order - 1)
            keys, key_indices = factorize(
                history << np.uint64(8) | windows.following.view(np.uint64)
            )
            by_order[order] = windows = ContextWindows(
                *_split_keys(keys, None), key_indices.take(windows.number)
            )
        return [by_order[order] for order in self.orders]

    @property
    def _key_mask(self) -> np.uint64:
        return np.uint64(256 ** min(max(self.orders) + 1, 8) - 1)

    def _window_keys(
        self, texts: Sequence[bytes]
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Encode every window like ``_as_keys``, as a zero-copy view if it fits. Callers must apply ``_key_mask``."""
        stream = _concat_with_padding(texts)
        uint64_view = np.ndarray(
            len(stream) - _HISTORY_BYTES + 1, ">u8", stream, strides=(1,)
        )
        if max(self.orders) < _HISTORY_BYTES:
            return uint64_view[1:], None
        return self._as_keys(
            uint64_view[:-1].astype(np.uint64), stream[_HISTORY_BYTES:]
        )

    def _as_keys(
        self, history: np.ndarray, next_bytes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Pack each window into an integer key, dictionary-encoding histories that are too long to fit."""
        if max(self.orders) < _HISTORY_BYTES:
            return history << np.uint64(8) | next_bytes, None
        histories, history_indices = np.unique(history, return_inverse=True)
        return history_indices.astype(np.uint64) << np.uint64(8) | next_bytes, histories


def _concat_with_padding(texts: Sequence[bytes]) -> np.ndarray:
    # 0xFF never occurs in UTF-8, so it is a safe separator. Padding both ends makes windows independent of text order.
    return np.frombuffer((b"\xff" * _HISTORY_BYTES).join([b"", *texts, b""]), np.uint8)


def sum_by_cell(cells: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct cells and the total count of each."""
    cells, counts = sort_by_key(cells, counts)
    run_ends = np.flatnonzero(np.roll(is_run_start(cells), -1))
    return cells[run_ends], np.diff(counts.cumsum()[run_ends], prepend=0)


def _split_keys(
    keys: np.ndarray, histories: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray]:
    history = keys >> np.uint64(8)
    return history if histories is None else histories[history], keys.view(
        np.int64
    ) & 255


def _context_hash(history: np.ndarray, order: int) -> np.ndarray:
    # Left-shifting the multiplier makes the product depend only on the last ``order`` bytes of the history.
    return history * np.uint64((GOLDEN_RATIO_64 << 64 - 8 * order) % 2**64)


def _mix_hash(values: np.ndarray) -> np.ndarray:
    return (values ^ values >> np.uint64(32)) * np.uint64(GOLDEN_RATIO_64)


def _slices(length: int, step: int) -> Iterator[slice]:
    return (slice(start, start + step) for start in range(0, length, step))


def path_logits(counts: np.ndarray) -> np.ndarray:
    """Compute the logits of the four bits on the path to each cell, packed as four int8 values in one uint32."""
    slots = counts.reshape(-1, CELLS_PER_SLOT)
    logits = np.empty((len(slots), CELLS_PER_SLOT, 4), np.int8)
    for batch in _slices(len(slots), _SLOT_BATCH_SIZE):
        branches = slots[batch].astype(np.float32)
        for bit in (3, 2, 1, 0):
            zeros, ones = branches[:, 0::2], branches[:, 1::2]
            one_logits = np.rint(
                np.log((ones + _PRIOR_COUNT) / (zeros + _PRIOR_COUNT)) / _LOGIT_STEP
            ).clip(-127, 127)
            branch_logits = (
                np.stack([-one_logits, one_logits], axis=2)
                .astype(np.int8)
                .reshape(branches.shape)
            )
            logits[batch, :, bit] = np.repeat(branch_logits, 8 >> bit, axis=1)
            branches = zeros + ones
    return logits.view(np.uint32).ravel()


@dataclass(frozen=True, eq=False)
class FrequentCellCache:
    """A fixed-size, direct-mapped cache of logits for the most frequent cells.

    A cell is stored at index ``cell % len(entries)``. Each entry holds a tag (the quotient plus one) and the logits.
    """

    entries: np.ndarray

    @classmethod
    def of(
        cls,
        capacity: int,
        candidates: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]] = (),
    ) -> FrequentCellCache:
        """Build a cache from ``(cells, counts, logits)`` candidates, resolving collisions by highest count."""
        # An odd size keeps the cells of common nibbles from clustering at the same indices.
        size = max(capacity - 1, 0) | 1
        entries = np.zeros((size, 2), np.uint32)
        max_counts = np.zeros(size, np.float32)
        for cells, counts, logits in candidates:
            quotients, indices = np.divmod(cells, size)
            admitted = (counts > max_counts[indices]) & (quotients + 1 < 2**32)
            entries[indices[admitted]] = np.stack(
                [quotients[admitted] + 1, logits[admitted]], axis=1
            )
            max_counts[indices[admitted]] = counts[admitted]
        return cls(entries)

    def find(self, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up the cells and return a hit mask and their logits, which are valid only for hits."""
        quotients = cells // len(self.entries)
        entries = self.entries.take(cells - quotients * len(self.entries), axis=0)
        return entries[:, 0] == quotients + 1, entries[:, 1]


@dataclass(frozen=True, eq=False)
class BitModel:
    """Predictor logits, plus the initial gated mixer weights and refiner (adaptive probability map) for every text.

    ``logits`` may cover only a prefix of the tables, and ``frequent`` may cache some of the remaining cells. Scoring
    then requires ``fetched_logits``: the logits of the cells that ``missing_cells`` returns for the texts.
    """

    contexts: ContextConfig
    logits: np.ndarray
    weights: np.ndarray
    refiner: np.ndarray
    frequent: FrequentCellCache = FrequentCellCache.of(0)

    @classmethod
    def averaging(cls, contexts: ContextConfig, logits: np.ndarray) -> BitModel:
        """Create a model with equal initial weights for all orders."""
        weights = np.full(
            (len(contexts.orders), _NUM_BYTE_CLASSES, 8),
            1 / len(contexts.orders),
            np.float32,
        )
        return cls(contexts, logits, weights, np.zeros(_REFINER_BINS, np.float32))

    def warmed_up(self, text: bytes, fetched_logits: bytes = b"") -> BitModel:
        """Return a copy initialized with the weights and refiner learned from ``text``."""
        _, weights, refiners = self._read(
            [text], *self._predictions([text], fetched_logits)
        )
        return replace(self, weights=weights[:, 0], refiner=refiners[0])

    def bits(self, texts: Sequence[bytes], fetched_logits: bytes = b"") -> np.ndarray:
        """Return the code length of each text in bits. Texts are scored independently."""
        return self._read(texts, *self._predictions(texts, fetched_logits))[0]

    def missing_cells(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the sorted distinct cells that the texts need but the model does not store locally."""
        missing = np.concatenate(
            [cells[self._held(cells)[1]] for cells in self.contexts.needed_cells(texts)]
        )
        missing.sort()
        return missing[is_run_start(missing)]

    def _held(self, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up the cells locally and return their logits and the indices of the misses still to be filled in."""
        is_local = np.empty(len(cells), bool)
        logits = np.empty(len(cells), np.uint32)
        for batch in _slices(len(cells), _CELL_BATCH_SIZE):
            is_local[batch], logits[batch] = self.frequent.find(cells[batch])
        prefix_indices = np.flatnonzero(cells < len(self.logits))
        is_local[prefix_indices], logits[prefix_indices] = (
            True,
            self.logits[cells[prefix_indices]],
        )
        return logits, np.flatnonzero(~is_local)

    def _filled_in(
        self, cells_by_order: Iterable[np.ndarray], fetched_logits: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the logits of each order's cells, filling local misses from ``fetched_logits``."""
        for cells in cells_by_order:
            logits, missing = self._held(cells)
            requested_cells, missing = sort_by_key(cells[missing], missing)
            is_new = is_run_start(requested_cells)
            logits[missing], fetched_logits = (
                fetched_logits[is_new.cumsum() - 1],
                fetched_logits[np.count_nonzero(is_new) :],
            )
            yield logits

    def _predictions(
        self, texts: Sequence[bytes], fetched_logits: bytes
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the window indices of the stride at each position, and the eight bit logits per window and order."""
        windows, window_indices = self.contexts.windows(texts)
        window_indices = _stride_view(window_indices)
        logits_by_order = list(
            self._filled_in(
                self.contexts.cells(windows), np.frombuffer(fetched_logits, np.uint32)
            )
        )
        indices_by_order = [order_windows.number for order_windows in windows]
        del windows
        logits = np.empty((len(indices_by_order[0]), len(indices_by_order)), np.uint64)
        for batch in _slices(len(logits), _CELL_BATCH_SIZE):
            for order_index, indices in enumerate(indices_by_order):
                logits[batch, order_index] = (
                    logits_by_order[order_index].view(np.uint64).take(indices[batch])
                )
        return window_indices, logits

    def _read(
        self, texts: Sequence[bytes], window_indices: np.ndarray, logits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Score texts in vectorized lanes: for each stride, predict, accumulate the log loss, then update online."""
        lengths = np.array([len(text) for text in texts], np.int64)
        starts = (lengths + _HISTORY_BYTES).cumsum() - lengths - _HISTORY_BYTES
        prev_bytes = _stride_view(_concat_with_padding(texts)[_HISTORY_BYTES - 1 :])
        weights = np.repeat(self.weights[:, None], _LANES, axis=1)
        refiners = np.tile(self.refiner, (_LANES, 1))
        center_bins = np.arange(_MAX_LOGIT, refiners.size, _REFINER_BINS, np.float32)[
            :, None
        ].repeat(8 * _STRIDE, 1)
        nats = np.zeros(len(texts))
        for text_ids, offsets in _schedule_lanes(lengths):
            num_active = len(text_ids)
            positions = starts[text_ids] + offsets
            remaining = lengths[text_ids] - offsets
            for starting_lane in (offsets == 0).nonzero()[0]:
                weights[:, starting_lane], refiners[starting_lane] = (
                    self.weights,
                    self.refiner,
                )
            lanes = np.arange(num_active)[:, None]
            logits_by_order = (
                logits.take(window_indices[positions], axis=0).transpose(2, 0, 1).copy()
            )
            inputs = logits_by_order[..., None].view(np.int8).astype(np.float32)
            byte_class = _BYTE_CLASS_LOOKUP.take(prev_bytes[positions])
            gated = (
                (weights * _LOGIT_STEP)
                .reshape(len(weights), -1, 8)
                .take(byte_class + lanes * _NUM_BYTE_CLASSES, axis=1)
            )
            mixed = (
                np.einsum("olsb,olsb->lsb", gated, inputs)
                .reshape(num_active, -1)
                .clip(-_MAX_LOGIT, _MAX_LOGIT)
            )
            bins = (np.rint(mixed) + center_bins[:num_active]).astype(np.intp)
            mixed += refiners.take(bins, mode="wrap")
            odds_against = np.exp(np.negative(mixed, out=mixed), out=mixed)
            for ending_lane in (remaining < _STRIDE).nonzero()[0]:
                odds_against[ending_lane, 8 * remaining[ending_lane] :] = 0
            inverse_prob = odds_against + 1
            error = np.divide(odds_against, inverse_prob, out=odds_against)
            nats[text_ids] += np.log(inverse_prob, out=inverse_prob).sum(axis=1)

            inputs *= error.reshape(num_active, _STRIDE, 8)
            gradient = (
                byte_class[:, None]
                == np.arange(_NUM_BYTE_CLASSES, dtype=np.uint8)[:, None]
            ).astype(np.float32) @ inputs
            weights[:, :num_active] += (gradient * (_MIXER_RATE * _LOGIT_STEP)).clip(
                -_MAX_CHANGE, _MAX_CHANGE
            )
            bin_error = np.bincount(
                bins.ravel(), error.ravel(), num_active * _REFINER_BINS
            ).reshape(num_active, -1)
            refiners[:num_active] += (
                (bin_error - bin_error[:, ::-1]) * _REFINER_RATE
            ).clip(-_MAX_CHANGE, _MAX_CHANGE)
        return nats / np.log(2), weights, refiners


def _stride_view(values: np.ndarray) -> np.ndarray:
    """Return a zero-padded sliding view of the ``_STRIDE`` values starting at each position."""
    return np.lib.stride_tricks.sliding_window_view(
        np.pad(values, (0, _STRIDE)), _STRIDE
    )


def _schedule_lanes(lengths: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Assign texts to the least-loaded lane, longest first, and yield each step's active texts and byte offsets."""
    stride_counts = -(-lengths // _STRIDE)
    loads = np.zeros(_LANES, np.int64)
    lanes = np.empty_like(lengths)
    start_steps = np.empty_like(lengths)
    for text_id in np.argsort(-lengths):
        lanes[text_id] = free_lane = loads.argmin()
        start_steps[text_id] = loads[free_lane]
        loads[free_lane] += stride_counts[text_id]
    text_ids = np.arange(len(lengths)).repeat(stride_counts)
    stride_indices = (
        np.arange(len(text_ids)) - (stride_counts.cumsum() - stride_counts)[text_ids]
    )
    steps = start_steps[text_ids] + stride_indices
    lanes = lanes[text_ids]
    # Sort the longest-running lanes first so that active lanes keep their positions when another finishes.
    sort_order = np.lexsort((lanes, -loads[lanes], steps))
    for batch in np.split(sort_order, np.flatnonzero(is_run_start(steps[sort_order])))[
        1:
    ]:
        yield text_ids[batch], stride_indices[batch] * _STRIDE
