"""Tests for union-find and tiled joins on skewed buckets."""

import random

from pyspark.sql.functions import expr

from marketflow.llm import tiles
from marketflow.llm.components import find_component_roots
from marketflow.sources.scratch import Scratch
from tests.llm.support import find_connected_components


def test_union_find_handles_chains_stars_loops_and_nulls(spark):
    rng = random.Random(1)
    shuffled = rng.sample(range(1000, 1060), 60)
    edges = [(n, n + 1) for n in range(-50, 50)] + list(zip(shuffled, shuffled[1:]))
    edges += [(900, n) for n in range(500, 700)]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    with Scratch(spark) as scratch:
        edges_df = spark.createDataFrame(
            [*edges, *edges[:9], (7777, 7777), (None, 3)], "a long, b long"
        )
        assert dict(find_component_roots(edges_df, scratch).collect()) == {
            n: root for n, root in expected.items() if n != root
        }


def test_skewed_bucket_is_split_into_tiles_and_each_pair_is_joined_once(
    spark, monkeypatch
):
    monkeypatch.setattr(tiles, "TILE_ROWS", 10)
    with Scratch(spark) as scratch:
        entries = tiles.filter_shared_buckets(
            spark.range(101).withColumn("bucket", expr("id div 100")), scratch
        )
        pairs = tiles.join_within_buckets(entries, entries, "id", expr("l.id < r.id"))
        pairs_per_tile = [
            row["count"]
            for row in pairs.groupBy("tile_row", "tile_column").count().collect()
        ]
    assert sum(pairs_per_tile) == 100 * 99 // 2 and max(pairs_per_tile) < 300
