"""Tests for the join strategies used by iterative graph algorithms."""

import pytest
from pyspark.sql import functions as F

from playshelf.operators import graphs
from tests.support import rows


def test_page_rank_does_not_broadcast_scores(spark, monkeypatch, capsys):
    original_materialize = graphs.materialize_and_measure
    monkeypatch.setattr(
        graphs,
        "materialize_and_measure",
        lambda df, **kwargs: df.explain() or original_materialize(df, **kwargs),
    )
    ring_edges_df = (
        spark.range(4)
        .select("id", (F.col("id") + 1) % 4, F.lit(1))
        .toDF("source", "target", "weight")
    )
    scores_df = graphs.page_rank(spark.range(4).toDF("node"), ring_edges_df)
    plans = capsys.readouterr().out
    assert "Join" in plans and "Broadcast" not in plans
    assert [score for _, score in rows(scores_df)] == pytest.approx([0.25] * 4)
