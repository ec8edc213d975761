"""One-to-one matching of two event logs by nearest timestamp."""

from watchledger.operators.matching.greedy import match_nearest
from watchledger.operators.matching.optimal import optimal_cost

__all__ = ["match_nearest", "optimal_cost"]
