"""Test that joins on partitioned edges match regular DataFrame joins, including for skewed keys."""

from starmart.operators.dealt import PartitionedEdges
from starmart.sources.scratch import materialize
from tests.compare import assert_tables_equal


def test_skewed_joins_preserve_all_edges_and_unpersist_on_exit(crowded):
    edges_df = crowded.range(3000).selectExpr(
        "if(id % 2 = 0, 0, id % 301) AS owner", "if(id % 3 = 0, 0, id % 97) AS item"
    )
    edges_df = materialize(edges_df)
    weights_df = crowded.range(90).selectExpr("id AS item", "id + 1 AS weight")
    with PartitionedEdges(edges_df, "owner", "item") as edges:
        assert len(edges.by_owner.parts) == 2
        weight_sums = edges.with_items(weights_df).map(
            lambda part: part.groupBy("owner").sum("weight")
        )
        expected_df = edges_df.join(
            edges_df.join(weights_df, "item").groupBy("owner").sum("weight"), "owner"
        )
        assert_tables_equal(edges.by_owner.join(weight_sums).rows, expected_df)
    assert not any(part.storageLevel.useMemory for part in edges.by_owner.parts)
