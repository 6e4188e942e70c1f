"""Links between vectors of which only one visits the other's cell."""

import pyarrow as pa

from clickmart.llm.embedding_index import _compare


def test_a_link_found_from_one_side_counts_for_both():
    block = pa.table({
        "id": [1, 2, 3],
        "copies": [4, 1, 1],
        "embedding": [[1.0, 0.0], [1.0, 0.1], [1.0, 0.2]],
        "home": [7, 8, 8],
        "resident": [False, True, True],
        "cells": pa.array([None, [8, 9], [8, 7]], pa.list_(pa.int32())),
    })
    rows = {r["id"]: (r["links"], r["root"]) for r in _compare(block, 2, 0.93).to_pylist()}
    assert rows == {1: (2, 1), 2: (4, 1), 3: (0, 1)}
