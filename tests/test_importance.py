from dataclasses import replace

import numpy as np
import pytest
from tripflow.models import importance


def test_permutation_has_no_fixed_points_and_is_independent_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(importance, "BLOCK_ROWS", 50)
    first, second = (
        dict(
            importance.with_permuted_columns(df, ["id"], 1)
            .select("id", "donor.id")
            .collect()
        )
        for df in (spark.range(500), spark.range(500).repartition(3))
    )
    assert first == second and sorted(first.values()) == list(range(500))
    assert all(row_id != donor_id for row_id, donor_id in first.items())
