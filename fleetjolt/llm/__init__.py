"""Text corpus preprocessing for language model training.

Documents are rows with ``doc_id`` and ``text`` columns. Every operator follows these rules:

- Null text is treated as empty, and text is never truncated, regardless of length.
- Empty input produces an empty result with the usual schema.
- Reports have one row per input row, even with null or duplicate IDs. Identical rows get identical results.
- Extra columns never affect a result, regardless of their names. Operators that return documents pass them through.
"""

from pyspark import cloudpickle

import fleetjolt

# Serialise the library's code with each task so that executors don't need it installed.
cloudpickle.register_pickle_by_value(fleetjolt)
