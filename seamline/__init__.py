"""seamline: order economics, inventory series and restock estimation for an
online-marketplace seller, written as composable Spark DataFrame jobs.

Layers:

* ``sources``   - landing raw export files (JSONL, CSV, XLSX) and typed lookups.
* ``functions`` - reusable Column expressions (dates, lenient casts, shrinkage).
* ``operators`` - generic DataFrame operators (dedup, allocation, densify, checks).
* ``plans``     - the seller's jobs: staging, economics, dimensions, inventory,
                  demand estimation, analyses, data-quality checks, the build.
* ``streaming`` - the landing job as an ``availableNow`` file stream.
"""

from seamline.config import Params
from seamline.session import build_session

__all__ = ["Params", "build_session"]
