"""Text corpus preprocessing for language model training.

| Module            | What it does                                                         |
| ----------------- | -------------------------------------------------------------------- |
| `html_extraction` | Extracts the main text of web pages using per-host DOM paths         |
| `quality`         | Filters low-quality text with a rule cascade, most efficient first   |
| `abusive_stems`   | Learns the blocklist for one of those rules from labelled documents  |
| `line_dedup`      | Removes lines repeated across many documents, batch by batch         |
| `jaccard_join`    | Finds near-duplicates with an exact similarity join on word shingles |
| `language_model`  | Scores texts with n-gram counts stored in a Bloom filter             |
| `top_k`           | Runs exact top-k inner product search                                |
| `token_counts`    | Counts tokens, splitting very large texts across tasks               |
| `mixing`          | Samples documents to match target weights over a source hierarchy    |
| `sharding`        | Shards documents along a Hilbert curve over their metadata           |
| `pieces`          | Encodes and decodes with a SentencePiece BPE model                   |

The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle the few functions that tasks run by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
