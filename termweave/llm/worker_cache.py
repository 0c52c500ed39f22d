"""What Python worker processes remember between batches, for one operator at a time.

Spark keeps its Python workers and uses them for one stage after another. Encoders and
their caches would add up there, so an operator that starts in a worker drops what
others left.
"""

from __future__ import annotations

_caches: dict[str, dict] = {}


def cache_of(operator: str) -> dict:
    """The worker's cache for ``operator``; the caches of all others are dropped."""
    for other in _caches.keys() - {operator}:
        del _caches[other]
    return _caches.setdefault(operator, {})
