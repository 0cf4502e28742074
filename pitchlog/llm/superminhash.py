"""Word shingle sets and their SuperMinHash signatures (Ertl, 2017)."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from pitchlog.llm.words import GOLDEN_RATIO, NOT_WHITE_SPACE, TokenizedTexts, mix64
from pitchlog.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# Slot indices and element ranks must each fit in one byte.
SIGNATURE_SLOTS = 192
_RANK_SHIFT = 56
_EMPTY_SLOT = np.iinfo(np.uint64).max

_ELEMENTS_PER_STEP = 32_768
_MATMUL_BLOCK_CELLS = 1 << 22


class ShingleSets:
    """Distinct ``size``-word shingles per text, as 64-bit hashes. A shorter text with any words yields one shingle."""

    def __init__(self, texts: pa.StringArray, size: int):
        words = TokenizedTexts(pc.ascii_lower(texts), NOT_WHITE_SPACE)
        is_shingle_start = (words.remaining >= size) | (words.places == 0)
        shingles = words.grams(size)[is_shingle_start]
        text_ids = words.owners[is_shingle_start]
        for start, end in pairwise(
            np.searchsorted(text_ids, np.arange(len(texts) + 1))
        ):
            shingles[start:end].sort()
        is_distinct = np.ones(len(shingles), bool)
        is_distinct[1:] = (shingles[1:] != shingles[:-1]) | (
            text_ids[1:] != text_ids[:-1]
        )
        self.shingles = shingles[is_distinct]
        self.owners = text_ids[is_distinct]
        self.sizes = np.bincount(self.owners, minlength=len(texts))

    def digests(self) -> list[bytes]:
        """Return a 128-bit digest per set. Identical sets have the same digest."""
        return [
            xxhash.xxh3_128_digest(shingles)
            for shingles in np.split(self.shingles, np.cumsum(self.sizes)[:-1])
        ]

    def intersections(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return pairwise intersection sizes of the ``left`` and ``right`` sets. Not valid for self-pairs."""
        order = np.argsort(self.shingles)
        _, doc_freqs = np.unique(self.shingles[order], return_counts=True)
        set_ids = self.owners[order][np.repeat(doc_freqs > 1, doc_freqs)]
        doc_freqs = doc_freqs[doc_freqs > 1]
        columns = np.repeat(np.arange(len(doc_freqs)), doc_freqs)
        intersection_sizes = np.zeros((len(left), len(right)), np.int64)
        block_width = min(_MATMUL_BLOCK_CELLS // len(self.sizes), len(doc_freqs)) or 1
        for block_start in range(0, len(doc_freqs), block_width):
            entries = slice(
                *np.searchsorted(columns, [block_start, block_start + block_width])
            )
            incidence = np.zeros((len(self.sizes), block_width), np.float32)
            incidence[set_ids[entries], columns[entries] - block_start] = 1
            intersection_sizes += (incidence[left] @ incidence[right].T).astype(
                np.int64
            )
        return intersection_sizes

    def signatures(self) -> np.ndarray:
        """Return one signature per set. Two sets match in a slot with probability equal to their Jaccard similarity."""
        signatures = np.full((len(self.sizes), SIGNATURE_SLOTS), _EMPTY_SLOT, np.uint64)
        for start in range(0, len(self.shingles), _ELEMENTS_PER_STEP):
            elements, set_ids = (
                values[start : start + _ELEMENTS_PER_STEP]
                for values in (self.shingles, self.owners)
            )
            _update_signatures(
                elements, set_ids - set_ids[0], signatures[set_ids[0] : set_ids[-1] + 1]
            )
        return signatures


def _update_signatures(
    elements: np.ndarray, set_ids: np.ndarray, signatures: np.ndarray
) -> None:
    """Update each set's signature in place with the per-slot minimum of its elements' values.

    Each element seeds a Fisher-Yates shuffle of the slots. Its value in a slot is that slot's rank in the permutation
    plus a random fraction, so it can only be small in a few slots, which reduces variance. An element is dropped
    early once every slot in its set's signature has a rank below the current one.
    """
    permutations = np.tile(np.arange(SIGNATURE_SLOTS, dtype=np.uint8), len(elements))
    rng_states = elements
    offsets = np.arange(len(elements)) * SIGNATURE_SLOTS
    for rank in range(SIGNATURE_SLOTS):
        active_sets = signatures.max(axis=1) >> _RANK_SHIFT >= rank
        if not (is_active := active_sets[set_ids]).all():
            rng_states = rng_states[is_active]
            offsets = offsets[is_active]
            set_ids = set_ids[is_active]
        if not len(rng_states):
            return
        rng_states = rng_states + GOLDEN_RATIO
        draws = mix64(rng_states)
        swap_indices = (
            offsets
            + rank
            + ((draws & 0xFFFFFF) * np.uint64(SIGNATURE_SLOTS - rank) >> 24).view(
                np.int64
            )
        )
        slots = permutations[swap_indices]
        permutations[swap_indices] = permutations[offsets + rank]
        values = draws >> (64 - _RANK_SHIFT) | np.uint64(rank << _RANK_SHIFT)
        np.minimum.at(signatures.reshape(-1), set_ids * SIGNATURE_SLOTS + slots, values)


def choose_band_width(threshold: float, max_false_negative_rate: float) -> int:
    """Return the largest LSH band width within the false negative limit at ``threshold`` similarity, or 1 if none."""
    valid_widths = (
        width
        for width in range(1, SIGNATURE_SLOTS + 1)
        if (1 - threshold**width) ** (SIGNATURE_SLOTS // width)
        <= max_false_negative_rate
    )
    return max(valid_widths, default=1)


def compute_band_keys(signatures: np.ndarray, width: int) -> np.ndarray:
    """Hash each signature into one LSH key per band of ``width`` slots, salted by band index to keep bands distinct."""
    num_bands = SIGNATURE_SLOTS // width
    keys = np.arange(num_bands, dtype=np.uint64) * GOLDEN_RATIO
    for slot in range(width):
        keys = mix64(keys ^ signatures[:, slot : num_bands * width : width])
    return keys.view(np.int64)
