"""BagMinHash signatures of weighted sets.

Every element has a Poisson process of points over its weight: a point has an
arrival time, a height in the weight and a slot. Heights are discretised into levels that double
(0-1, 1-2, 2-4, ...), and a level is only visited by elements whose weight
reaches it. An element of weight w owns the points below height w, so two sets own
the same first point of a slot with a probability equal to their weighted
Jaccard similarity. Points are drawn in order of time and only until every
slot is filled, so a large set costs one draw per element.
"""

from __future__ import annotations

import numpy as np

from shopframe.llm.words import mix

_STEP = np.uint64(0x9E3779B97F4A7C15)


def _uniform(bits: np.ndarray) -> np.ndarray:
    """Uniform numbers in (0, 1] from hashed bits."""
    return ((bits >> np.uint64(11)).astype(np.float64) + 1) * 2.0 ** -53


def signatures(owner: np.ndarray, element: np.ndarray, weight: np.ndarray, sets: int, slots: int) -> np.ndarray:
    """Signature of each set: the arrival time of the first point in every slot.

    ``owner`` is the number of the set that holds the element, from 0 to ``sets`` - 1, and
    ``weight`` is positive. Sets without elements get infinite times. Two signatures agree in a slot
    with a probability equal to the sets' weighted Jaccard similarity.
    """
    first = np.full(sets * slots, np.inf)
    total = np.bincount(owner, weight, sets)
    until = np.divide(slots * (np.log(slots) + 3), total, out=np.zeros(sets), where=total > 0)
    open_sets = total > 0
    while open_sets.any():
        chosen = open_sets[owner]
        _draw(owner[chosen], element[chosen], weight[chosen], until, slots, first)
        open_sets &= np.isinf(first.reshape(sets, slots)).any(axis=1)
        first.reshape(sets, slots)[open_sets] = np.inf
        until *= 2
    return first.reshape(sets, slots)


def _draw(owner: np.ndarray, element: np.ndarray, weight: np.ndarray, until: np.ndarray, slots: int,
          first: np.ndarray) -> None:
    """Put all points up to each set's time limit into ``first``."""
    low, high, level = 0.0, 1.0, 0
    while len(owner):
        state = mix(element + np.uint64(level * int(_STEP) % 2**64))
        own, top, time = owner, weight, np.zeros(len(owner))
        while len(own):
            state = mix(state + _STEP)
            time = time - np.log(_uniform(state)) / (high - low)
            alive = time <= until[own]
            own, top, time, state = own[alive], top[alive], time[alive], state[alive]
            place = mix(state ^ _STEP)
            slot = (place >> np.uint64(32)) % np.uint64(slots)
            height = low + (high - low) * _uniform(place << np.uint64(32))
            owned = height <= top
            np.minimum.at(first, own[owned] * slots + slot[owned].astype(np.int64), time[owned])
        reaches = weight > high
        owner, element, weight = owner[reaches], element[reaches], weight[reaches]
        low, high, level = high, high * 2, level + 1
