"""Near copies that share each coordinate with many unrelated documents, as texts of common passages do."""

import numpy as np
import pandas as pd
import pytest

from rollbook.llm import near_duplicates
from rollbook.llm.scratch import Scratch


@pytest.mark.parametrize("block", [1024, 16])
def test_copies_are_found_among_many_that_share_their_coordinates(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "LIST_BLOCK", block, raising=False)
    rng = np.random.default_rng(5)
    size = near_duplicates.COORDINATES
    # Each coordinate has four values, so every one of them stands in about 500 signatures.
    values = rng.integers(1, 1 << 62, (4, size))
    tokens = values[rng.integers(0, 4, (2000, size)), np.arange(size)]
    tokens[1000:1008] = tokens[:8]
    signatures = spark.createDataFrame(pd.DataFrame({"rep": range(len(tokens)), "tokens": [t.tolist() for t in tokens]}), "rep long, tokens array<long>")
    found = near_duplicates._families(signatures.cache(), 41, Scratch(spark, "families")).collect()
    assert {(r["rep"], r["family"]) for r in found} == {(i + j, i) for i in range(8) for j in (0, 1000)}
