"""End-to-end tests for the corpus pipeline, and tests for queries on empty tables."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from marketflow.llm import queries
from tests.llm.support import table, write_corpus


def test_each_stage_transforms_previous_stage_output(spark, small_market, tmp_path):
    rows = [
        tuple(row.values())
        for row in pq.read_table(f"{small_market}/documents.parquet").to_pylist()
    ]
    labels = [
        tuple(row.values())
        for row in pq.read_table(f"{small_market}/labels.parquet").to_pylist()
    ]
    good_ids, bad_ids = (
        {doc_id for doc_id, quality, _ in labels if quality == value}
        for value in (1, 0)
    )
    words = random.Random(12).sample(
        [word for row in rows if row[0] in good_ids for word in row[1].split()], 600
    )
    prose, rewrapped = (
        "\n".join(" ".join(words[i : i + n]) for i in range(0, 600, n))
        for n in (20, 50)
    )
    injected_rows = [
        (1001, prose),
        (1001, prose),
        (1002, prose),
        (1003, rewrapped),
        (1004, "buy$$$ now### " * 90),
    ]
    docs = table(spark, "documents", [*rows, *injected_rows, (None, None), (1005, "")])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    table(spark, "labels", labels).write.parquet(str(tmp_path / "labels.parquet"))

    tokens = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
    stages = [
        pq.read_table(tmp_path / "out" / name) for name, _ in corpus_pipeline.STAGES
    ]
    filtered, trimmed, deduplicated, mixed, encoded = (
        Counter(stage["doc_id"].to_pylist()) for stage in stages
    )
    assert all(stage.column_names == docs.columns for stage in stages[:-1])
    assert (
        good_ids <= set(filtered)
        and len(bad_ids & set(filtered)) <= len(bad_ids) / 4
        and 1004 not in filtered
    )
    assert 1002 in filtered and 1002 not in trimmed
    assert all(
        row["n_chars"] in (None, len(row["text"] or ""))
        for row in stages[1].to_pylist()
    )
    assert (trimmed[1001], trimmed[1003], deduplicated[1001], deduplicated[1003]) == (
        2,
        1,
        1,
        0,
    )
    assert set(mixed) <= set(deduplicated) and max(mixed.values()) == 2
    assert (
        encoded == mixed
        and tokens.filter("n_tokens = size(token_ids) AND n_tokens > 0").count()
        == mixed.total()
    )


@pytest.mark.filterwarnings("ignore:.*anyone can undo")
@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.archive_pages,
        queries.pseudonymized_documents,
        queries.toxicity_scores,
        queries.source_mix,
        queries.nearest_embeddings,
        queries.embedding_components,
    ],
)
def test_empty_tables_give_empty_results(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []
