"""Graph algorithms implemented as iterative joins over an edge table with ``src`` and ``dst`` columns.

Neighbours are never collected into a list, so a high-degree node costs no more than its edges. Each iteration
is materialised to the cluster's shared directory, and only a convergence metric is returned to the driver.
"""

from tillhouse.operators.graph.groups import connected_components, strong_components
from tillhouse.operators.graph.paths import (
    all_pairs_hops,
    longest_paths,
    nearest_origins,
)
from tillhouse.operators.graph.rank import page_rank

__all__ = [
    "all_pairs_hops",
    "connected_components",
    "longest_paths",
    "nearest_origins",
    "page_rank",
    "strong_components",
]
