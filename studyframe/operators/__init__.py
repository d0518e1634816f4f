"""DataFrame-in, DataFrame-out operators for repeated-measures data."""

from studyframe.operators import clean, enrich, ordering, pairing, stats

__all__ = ["clean", "enrich", "ordering", "pairing", "stats"]
