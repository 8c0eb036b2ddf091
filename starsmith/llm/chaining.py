"""Chain the exact matches between two texts, and align the chains into fuzzy-matched passages."""

import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from starsmith.llm.batches import RaggedArray

# An exact match: (start in the text, start in the source, length).
Anchor = tuple[int, int, int]

# X-drop threshold: extension stops once its score falls this many edits below the best score.
_X_DROP_EDITS = 4
# Matches more than this many words apart are separate passages.
_MAX_GAP = 100
# Extensions are vectorized up to this many edits. The few that need more run individually.
_MAX_BATCHED_EDITS = 48
_WORDS_PER_BATCH = 1 << 16


class Passage(NamedTuple):
    """A text span aligned to a source span with ``edits`` word-level edits."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int

    @property
    def identity(self) -> float:
        """Alignment identity: one minus the edits per word of the longer span."""
        return 1 - self.edits / max(
            self.end - self.start, self.source_end - self.source_start
        )


class _MaxFenwickTree:
    """A Fenwick tree for prefix maximum queries."""

    def __init__(self, size: int, min_value: tuple):
        self._nodes = [min_value] * (size + 1)

    def store(self, index: int, value: tuple) -> None:
        index += 1
        while index < len(self._nodes) and self._nodes[index] < value:
            self._nodes[index] = value
            index += index & -index

    def among_first(self, count: int) -> tuple:
        best = self._nodes[0]
        while count:
            best = max(best, self._nodes[count])
            count &= count - 1
        return best


def collinear_chains(
    anchors: Sequence[Anchor], gap_cost: float
) -> Iterator[list[Anchor]]:
    """Split the anchors into chains that ascend in both texts, highest score first.

    A chain's score is its matched word count minus ``gap_cost`` per word skipped in either text.
    The gap cost decomposes into one term per adjacent anchor, so a sweep along the text finds
    each anchor's best predecessor as a prefix maximum over the source end positions.
    """
    anchors = sorted(anchors)
    ends = [
        (x + length, y + length, index) for index, (x, y, length) in enumerate(anchors)
    ]
    ends.sort(reverse=True)
    source_ends = sorted({end_y for _, end_y, _ in ends})
    tree = _MaxFenwickTree(len(source_ends), (0.0, -1))
    scores, predecessors = [], []
    for x, y, length in anchors:
        while ends[-1][0] <= x:
            end_x, end_y, index = ends.pop()
            adjusted_score = scores[index] + gap_cost * (end_x + end_y)
            tree.store(bisect_left(source_ends, end_y), (adjusted_score, index))
        adjusted_score, index = tree.among_first(bisect_right(source_ends, y))
        gain = adjusted_score - gap_cost * (x + y)
        scores.append(length + max(gain, 0))
        predecessors.append(index if gain > 0 else -1)

    visited = {-1}
    for index in sorted(range(len(anchors)), key=lambda i: -scores[i]):
        chain = []
        while index not in visited:
            visited.add(index)
            chain.append(anchors[index])
            index = predecessors[index]
        if chain:
            yield chain[::-1]


def align_chains(
    texts: RaggedArray,
    sources: RaggedArray,
    chains: RaggedArray,
    min_words: int,
    min_identity: float,
) -> Iterator[tuple[int, Passage]]:
    """Run a batched ``align_chain``, yielding (chain index, passage) pairs.

    The first anchors of all chains are extended in one batch, as most chains have only one anchor.
    """
    anchors, offsets = chains
    x = anchors[offsets[:-1]]
    y = anchors[offsets[:-1] + 1]
    extended, finished = _extend_anchors(texts, sources, x, y, _edit_cost(min_identity))
    candidates = np.flatnonzero(
        ~finished
        | (np.diff(offsets) > 3)
        | (extended[:, 1] - extended[:, 0] >= min_words)
    )
    for index, fields in zip(candidates.tolist(), extended[candidates].tolist()):
        first_passage = Passage(*fields) if finished[index] else None
        if first_passage and offsets[index + 1] - offsets[index] == 3:
            yield index, first_passage
            continue
        words, source, chain = (
            values[bounds[index] : bounds[index + 1]]
            for values, bounds in (texts, sources, chains)
        )
        align_args = words.tolist(), source.tolist(), chain.reshape(-1, 3).tolist()
        for passage in align_chain(*align_args, min_words, min_identity, first_passage):
            yield index, passage


def align_chain(
    words: list[int],
    source: list[int],
    chain: Sequence[Anchor],
    min_words: int,
    min_identity: float,
    first_passage: Passage | None = None,
) -> list[Passage]:
    """Return the passages along a chain that meet ``min_words`` and ``min_identity``.

    Each anchor not covered by the previous passage is extended in both directions while the
    identity threshold holds, then merged with that passage if it also holds across the gap.
    ``first_passage`` is the precomputed extension of the first anchor, if available.
    """
    edit_cost = _edit_cost(min_identity)
    reversed_texts = words[::-1], source[::-1]
    passages = [first_passage] if first_passage else []
    for x, y, length in chain[len(passages) :]:
        if passages and _covers_anchor(
            passages[-1], words, source, (x, y, length), min_words
        ):
            continue
        left = _extend(*reversed_texts, len(words) - x, len(source) - y, edit_cost)
        right = _extend(words, source, x, y, edit_cost)
        extended = Passage(
            x - left[0], x + right[0], y - left[1], y + right[1], left[2] + right[2]
        )
        if passages and (
            merged := _merge_passages(
                passages[-1], extended, words, source, min_identity
            )
        ):
            passages[-1] = merged
        else:
            passages.append(extended)
    return [passage for passage in passages if passage.end - passage.start >= min_words]


def max_extension_edits(num_words: int, min_identity: float) -> int:
    """Return the maximum edits that X-drop allows in an extension's first ``num_words`` words."""
    return math.ceil((num_words - 1) * max(1 - min_identity, 1e-9)) + _X_DROP_EDITS


def may_extend(words: np.ndarray, source: np.ndarray, max_edits: int) -> np.ndarray:
    """Return a prefilter mask; False rows cannot match a source prefix within ``max_edits``.

    Every unedited word must also appear in the source row, at most ``max_edits`` positions away.
    """
    words, source = words.T.copy(), source.T.copy()
    missing_counts = np.zeros(words.shape[1], int)
    for pos, word in enumerate(words):
        missing_counts += (
            source[max(pos - max_edits, 0) : pos + max_edits + 1] != word
        ).all(axis=0)
    return missing_counts <= max_edits


def edit_distance(a: Sequence[int], b: Sequence[int]) -> int:
    """Compute the Levenshtein distance one row at a time."""
    shorter, longer = map(np.asarray, sorted((a, b), key=len))
    row = steps = np.arange(len(longer) + 1)
    for word in shorter:
        costs = np.append(
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (longer != word))
        )
        row = np.minimum.accumulate(costs - steps) + steps
    return int(row[-1])


def _edit_cost(min_identity: float) -> float:
    return 1 / max(1 - min_identity, 1e-9)


def _extend(
    words: list[int], source: list[int], x: int, y: int, edit_cost: float
) -> tuple[int, int, int]:
    """Return (text length, source length, edits) for the best X-drop extension from (x, y).

    For each edit count, only the furthest-reaching point on each diagonal is tracked.
    """
    best_score, result = 0.0, (0, 0, 0)
    wavefront, edits = {y - x: x}, 0
    size = len(words)
    source_size = len(source)
    x_drop = _X_DROP_EDITS * edit_cost
    while wavefront:
        next_wavefront: dict[int, int] = {}
        get_furthest = next_wavefront.get
        cost = edit_cost * edits
        for diagonal, pos in wavefront.items():
            limit = size if size + diagonal < source_size else source_size - diagonal
            while pos < limit and words[pos] == source[pos + diagonal]:
                pos += 1
            score = pos - x - cost
            if pos > limit or score <= best_score - x_drop:
                continue
            if score > best_score:
                best_score = score
                result = (pos - x, pos + diagonal - y, edits)
            if get_furthest(diagonal - 1, -1) <= pos:
                next_wavefront[diagonal - 1] = pos + 1
            if get_furthest(diagonal, -1) <= pos:
                next_wavefront[diagonal] = pos + 1
            if get_furthest(diagonal + 1, -1) < pos:
                next_wavefront[diagonal + 1] = pos
        wavefront, edits = next_wavefront, edits + 1
    return result


def _extend_anchors(
    texts: RaggedArray,
    sources: RaggedArray,
    x: np.ndarray,
    y: np.ndarray,
    edit_cost: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Extend each (x, y) both ways; return ``Passage`` fields and whether both sides finished."""
    (words, offsets), (source, source_offsets) = texts, sources
    pos = offsets[:-1] + x
    source_pos = source_offsets[:-1] + y
    reversed_args = (
        words[::-1].copy(),
        source[::-1].copy(),
        len(words) - pos,
        len(source) - source_pos,
    )
    left, left_finished = _extend_batch(*reversed_args, x, y, edit_cost)
    limits = offsets[1:] - pos, source_offsets[1:] - source_pos
    right, right_finished = _extend_batch(
        words, source, pos, source_pos, *limits, edit_cost
    )
    fields = x - left[0], x + right[0], y - left[1], y + right[1], left[2] + right[2]
    return np.column_stack(fields), left_finished & right_finished


def _extend_batch(
    words: np.ndarray,
    source: np.ndarray,
    x: np.ndarray,
    y: np.ndarray,
    limits: np.ndarray,
    source_limits: np.ndarray,
    edit_cost: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Run a vectorized ``_extend`` within length limits; return the results and a finished mask.

    The wavefront has one row per diagonal and one column per active extension. Each entry is the
    number of words consumed, or negative if the diagonal was pruned.
    """
    best_scores = np.zeros(len(x))
    results = np.zeros((3, len(x)), int)
    finished = np.ones(len(x), bool)
    active = np.arange(len(x))
    wavefront = np.zeros((1, len(x)), int)
    edits = 0
    while len(active) and edits <= _MAX_BATCHED_EDITS:
        row, column = active_cells = np.nonzero(wavefront >= 0)
        ids = active[column]
        consumed = wavefront[active_cells]
        source_consumed = consumed + row - edits
        remaining = np.minimum(
            limits[ids] - consumed, source_limits[ids] - source_consumed
        )
        consumed += _match_lengths(
            words, source, x[ids] + consumed, y[ids] + source_consumed, remaining
        )
        wavefront[active_cells] = np.where(remaining < 0, -1, consumed)

        scores = np.where(wavefront < 0, -np.inf, wavefront - edit_cost * edits)
        running_max = np.maximum(np.maximum.accumulate(scores), best_scores[active])
        column = np.flatnonzero(running_max[-1] > best_scores[active])
        consumed = wavefront[row := scores[:, column].argmax(axis=0), column]
        results[:, active[column]] = (
            consumed,
            consumed + row - edits,
            np.full(len(column), edits),
        )
        best_scores[active] = running_max[-1]

        pruned = scores <= running_max - _X_DROP_EDITS * edit_cost
        still_active = ~pruned.all(axis=0)
        padded = np.full((len(wavefront) + 4, still_active.sum()), -2)
        padded[2:-2] = np.where(pruned, -2, wavefront)[:, still_active]
        wavefront = np.maximum(np.maximum(padded[2:], padded[1:-1]) + 1, padded[:-2])
        active, edits = active[still_active], edits + 1
    finished[active] = False
    return results, finished


def _match_lengths(
    words: np.ndarray,
    source: np.ndarray,
    x: np.ndarray,
    y: np.ndarray,
    max_lengths: np.ndarray,
) -> np.ndarray:
    """Count the consecutive matching words from each (x, y), capped at ``max_lengths``."""
    lengths = np.zeros(len(x), int)
    active = np.flatnonzero(max_lengths > 0)
    width = 1
    active = active[words[x[active]] == source[y[active]]]
    while len(active):
        width = min(2 * width, _WORDS_PER_BATCH // len(active) + 1)
        offsets = lengths[active, None] + np.arange(width)
        text_words = words.take(x[active, None] + offsets, mode="clip")
        matches = text_words == source.take(y[active, None] + offsets, mode="clip")
        matches &= offsets < max_lengths[active, None]
        all_match = matches.all(axis=1)
        lengths[active] += np.where(all_match, width, matches.argmin(axis=1))
        active = active[all_match]
    return lengths


def _covers_anchor(
    passage: Passage, words: list, source: list, anchor: Anchor, max_distance: int
) -> bool:
    """Check whether a passage covers an anchor and its exact extension within ``max_distance``."""
    x, y, length = anchor
    if x + length > passage.end:
        return False
    diagonal = y - x
    return not any(
        end - start <= max_distance
        and min(start, start + diagonal) >= 0
        and end <= len(words)
        and words[start:end] == source[start + diagonal : end + diagonal]
        for start, end in ((passage.start - 1, x), (x + length, passage.end + 1))
    )


def _merge_passages(
    a: Passage, b: Passage, words: list, source: list, min_identity: float
) -> Passage | None:
    gaps = b.start - a.end, b.source_start - a.source_end
    if min(gaps) < 0 or max(gaps) > _MAX_GAP or a.start == b.end:
        return None
    gap_edits = edit_distance(
        words[a.end : b.start], source[a.source_end : b.source_start]
    )
    merged = Passage(
        a.start, b.end, a.source_start, b.source_end, a.edits + gap_edits + b.edits
    )
    return merged if merged.identity >= min_identity else None
