"""An adaptive context-mixing range coder for one block of token ids.

The block is split into lanes of consecutive ids. Each lane has its own range coder, and all advance in
lockstep, so a step takes a few vectorized NumPy operations. They share one model, which starts empty:

- order 0 is the frequency of each id seen so far;
- orders 1 and 2 each predict the majority-vote successor of the last one or two ids, with a confidence;
- the three are mixed linearly, with weights learned for each combination of confidences and agreement.

Only integer arithmetic is used, so a block decodes identically on every machine.
"""

import numpy as np

from dipstick.llm.arrays import lengths_to_offsets

_COUNT_BITS = 20
_WEIGHT_BITS = 10
_TOTAL_BITS = _COUNT_BITS + _WEIGHT_BITS
_CONFIDENCE_BITS = 3
_MAX_CONFIDENCE = (1 << _CONFIDENCE_BITS) - 1
_NUM_MIXING_CONTEXTS = 2 << 2 * _CONFIDENCE_BITS
_ORDER_2_SLOTS = 1 << 18
_IDS_PER_LANE = 512
_MIN_RANGE = 1 << 31
_WORD_BITS = 32
_WORD_MASK = (1 << _WORD_BITS) - 1

# Every id reserves a count in the order-0 total, which must leave room for the learned frequencies.
MAX_VOCABULARY_SIZE = 1 << (_COUNT_BITS - 1)


class _Predictor:
    """Predicts the next id for each context by majority vote."""

    def __init__(self, n_contexts: int):
        self._entries = np.zeros(n_contexts, np.int32)

    def predict(self, contexts: np.ndarray) -> None:
        entries = self._entries.take(contexts)
        self._contexts, self.ids, self.confidence = (
            contexts,
            entries >> _CONFIDENCE_BITS,
            entries & _MAX_CONFIDENCE,
        )

    def learn(self, ids: np.ndarray, hit: np.ndarray) -> None:
        """Increment confidence on a hit and decrement it on a miss; a miss at zero replaces the id.

        If several lanes update the same context, the last write wins.
        """
        confidence = self.confidence + hit + hit - 1
        replace_mask = confidence >> 31
        updated_ids = self.ids ^ ((self.ids ^ ids) & replace_mask)
        confidence -= confidence >> _CONFIDENCE_BITS
        self._entries[self._contexts] = (updated_ids << _CONFIDENCE_BITS) | confidence


class _Mixture:
    """The distribution of each lane's next id: order-0 frequencies plus a point mass on each predicted id."""

    def __init__(self, vocabulary_size: int, n_lanes: int):
        self._first = _Predictor(vocabulary_size)
        self._second = _Predictor(_ORDER_2_SLOTS)
        self._last = self._before_last = np.zeros(n_lanes, np.int64)
        self._counts = np.zeros(vocabulary_size, np.int64)
        # Hit counts per mixing context: neither order, order 1 only, order 2 only, and both.
        self._outcomes = np.tile([8, 1, 1, 0], (_NUM_MIXING_CONTEXTS, 1))
        self._recent: list[tuple[np.ndarray, np.ndarray]] = []
        self._steps = 0
        self._reweigh()

    def predict(self) -> None:
        order1, order2 = self._first, self._second
        order1.predict(self._last)
        order2.predict(
            (self._before_last * 162_013 + self._last) & (_ORDER_2_SLOTS - 1)
        )
        confidences = (order1.confidence << _CONFIDENCE_BITS) | order2.confidence
        self._situation = (confidences << 1) | (order1.ids == order2.ids)
        weights = self._weights.take(self._situation)
        order1_weight = weights >> _WEIGHT_BITS
        order2_weight = weights & ((1 << _WEIGHT_BITS) - 1)
        self._scale = (1 << _WEIGHT_BITS) - order1_weight - order2_weight
        self._first_spike, self._second_spike = (
            order1_weight << _COUNT_BITS,
            order2_weight << _COUNT_BITS,
        )

    def id_at(self, points: np.ndarray) -> np.ndarray:
        """Return the ids whose intervals contain ``points``, via an order-0 lookup after subtracting point masses."""
        if self._owners is None:
            all_ids = np.arange(
                len(self._shares), dtype=np.min_scalar_type(len(self._shares))
            )
            self._owners = np.repeat(all_ids, self._shares)
        order1_ids = self._first.ids
        order2_ids = self._second.ids
        order1_start = self._below.take(order1_ids) * self._scale + (
            self._second_spike & ((order2_ids - order1_ids) >> 31)
        )
        order2_start = self._below.take(order2_ids) * self._scale + (
            self._first_spike & ~((order2_ids - order1_ids) >> 31)
        )
        order1_mass_below = np.minimum(
            np.maximum(points, order1_start) - order1_start, self._first_spike
        )
        order2_mass_below = np.minimum(
            np.maximum(points, order2_start) - order2_start, self._second_spike
        )
        return self._owners.take(
            (points - order1_mass_below - order2_mass_below) // self._scale
        ).astype(np.int32)

    def accept(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Update the model with the observed ids and return their interval starts and sizes before the update."""
        order1, order2 = self._first, self._second
        self._before_last, self._last = self._last, ids.astype(np.int64)
        order1_hit = (order1.ids == ids).astype(np.int32)
        order2_hit = (order2.ids == ids).astype(np.int32)
        starts = self._below.take(self._last) * self._scale
        starts += self._first_spike & ((order1.ids - ids) >> 31)
        starts += self._second_spike & ((order2.ids - ids) >> 31)
        sizes = self._shares.take(self._last) * self._scale
        sizes += self._first_spike * order1_hit
        sizes += self._second_spike * order2_hit

        order1.learn(ids, order1_hit)
        order2.learn(ids, order2_hit)
        self._recent.append(
            (ids, (self._situation << 2) | (order2_hit << 1) | order1_hit)
        )
        self._steps += 1
        if self._steps.bit_count() == 1 and self._steps < _IDS_PER_LANE:
            self._reweigh()
        return starts, sizes

    def _reweigh(self) -> None:
        """Recompute the order-0 frequencies and mixing weights. Called whenever the observation count doubles."""
        if self._recent:
            ids, outcomes = map(np.concatenate, zip(*self._recent))
            self._counts += np.bincount(ids, minlength=len(self._counts))
            self._outcomes += np.bincount(
                outcomes, minlength=self._outcomes.size
            ).reshape(-1, 4)
            self._recent = []
        unreserved_mass = (1 << _COUNT_BITS) - len(self._counts)
        smoothed = self._counts * 64 + 1
        self._shares = (1 + smoothed * unreserved_mass // smoothed.sum()).astype(
            np.int32
        )
        self._below = lengths_to_offsets(self._shares).astype(np.int32)
        self._owners = None
        _, order1_only, order2_only, both = (
            self._outcomes * ((1 << _WEIGHT_BITS) - 1)
        ).T // self._outcomes.sum(axis=1)
        self._weights = ((order1_only << _WEIGHT_BITS) | (order2_only + both)).astype(
            np.int32
        )


def compress(ids: np.ndarray, vocabulary_size: int) -> bytes:
    """Encode a non-empty block of ids as per-lane word counts followed by each lane's 32-bit words."""
    if not 0 <= ids.min() <= ids.max() < vocabulary_size <= MAX_VOCABULARY_SIZE:
        raise ValueError(
            f"Ids must lie within a vocabulary of at most {MAX_VOCABULARY_SIZE}."
        )
    n_lanes, n_steps = _lane_shape(len(ids))
    ids_by_step = (
        np.pad(ids, (0, n_lanes * n_steps - len(ids)))
        .reshape(n_lanes, n_steps)
        .T.astype(np.int32, order="C")
    )
    model = _Mixture(vocabulary_size, n_lanes)
    low = np.zeros(n_lanes, np.int64)
    width = np.full(n_lanes, _MIN_RANGE)
    buffer = np.zeros((n_steps + 1) * n_lanes, np.int64)
    cursors = np.arange(n_lanes)
    for step_ids in ids_by_step:
        model.predict()
        starts, sizes = model.accept(step_ids)
        unit = width >> _TOTAL_BITS
        low += unit * starts
        width = unit * sizes
        renorm_lanes = np.flatnonzero(width < _MIN_RANGE)
        write_offsets = cursors[renorm_lanes]
        buffer[write_offsets], low[renorm_lanes], cursors[renorm_lanes] = (
            low[renorm_lanes],
            0,
            write_offsets + n_lanes,
        )
        width[renorm_lanes] <<= _WORD_BITS
    buffer[cursors] = low
    word_counts = cursors // n_lanes + 1
    words = buffer.reshape(-1, n_lanes)[: word_counts.max()].T[
        np.arange(word_counts.max()) < word_counts[:, None]
    ]
    # Sums accumulated between shifts can overflow into earlier words; carries never cross a lane boundary.
    while (carries := words >> _WORD_BITS).any():
        words &= _WORD_MASK
        words[:-1] += carries[1:]
    return word_counts.astype("<u2").tobytes() + words.astype("<u4").tobytes()


def decompress(data: bytes, n_ids: int, vocabulary_size: int) -> np.ndarray:
    """Decode ``n_ids`` ids from ``data`` produced by ``compress``."""
    n_lanes, n_steps = _lane_shape(n_ids)
    words = np.frombuffer(data, "<u4", offset=2 * n_lanes).astype(np.int64)
    cursors = lengths_to_offsets(np.frombuffer(data, "<u2", n_lanes))[:-1]
    model = _Mixture(vocabulary_size, n_lanes)
    code = words[cursors]
    width = np.full(n_lanes, _MIN_RANGE)
    ids_by_step = np.empty((n_steps, n_lanes), np.int32)
    for step_ids in ids_by_step:
        model.predict()
        unit = width >> _TOTAL_BITS
        step_ids[:] = model.id_at((code // unit).astype(np.int32))
        starts, sizes = model.accept(step_ids)
        code -= unit * starts
        width = unit * sizes
        renorm_lanes = np.flatnonzero(width < _MIN_RANGE)
        cursors[renorm_lanes] = read_offsets = cursors[renorm_lanes] + 1
        code[renorm_lanes] = (code[renorm_lanes] << _WORD_BITS) | words[read_offsets]
        width[renorm_lanes] <<= _WORD_BITS
    return ids_by_step.T.astype("<u4", order="C").ravel()[:n_ids]


def _lane_shape(n_ids: int) -> tuple[int, int]:
    n_lanes = -(-n_ids // _IDS_PER_LANE)
    return n_lanes, -(-n_ids // n_lanes)
