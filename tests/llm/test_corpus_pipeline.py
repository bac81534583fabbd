import hashlib
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from recorte.llm import recipe
from recorte.workspace import stage
from tests.comparison import assert_same_rows
from tests.llm.corpus import documents, edge_case_rows, read_table_rows
from tests.llm.test_secret_scan import reference_spans
from tests.llm.test_simhash import reference_fingerprint, reference_groups


def collect_stage_results(spark, docs, sf_dir):
    results = [docs]
    for _, transform in corpus_pipeline.STAGES:
        assert results[-1].dtypes == docs.dtypes
        results.append(stage(transform(spark, results[-1], sf_dir)))
    return [result.collect() for result in results]


def test_each_stage_transforms_previous_stage_output(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    _, non_toxic, deduplicated, redacted, mixed, encoded = collect_stage_results(
        spark, docs, tables
    )

    non_toxic_ids = {row.doc_id for row in non_toxic}
    labels = read_table_rows(tables, "labels", "doc_id", "toxic")
    assert sum(
        (doc_id in non_toxic_ids) == bool(toxic) for doc_id, toxic in labels
    ) <= 0.02 * len(labels)

    groups = reference_groups(
        [(row.doc_id, reference_fingerprint(row.text)) for row in non_toxic]
    )
    assert sorted(row.doc_id for row in deduplicated) == sorted(
        {canonical_id for _, _, canonical_id in groups}
    )
    assert len(deduplicated) < len(non_toxic)

    before, after = (
        {row.doc_id: row for row in rows} for rows in (deduplicated, redacted)
    )
    changed_ids = {doc_id for doc_id in before if before[doc_id] != after[doc_id]}
    assert (
        changed_ids
        == {doc_id for doc_id, row in before.items() if reference_spans(row.text)}
        != set()
    )
    assert all(
        row.n_chars == len(row.text) and not reference_spans(row.text)
        for row in redacted
    )

    assert set(mixed) < set(redacted)
    decoded = (
        recipe.load_byte_vocabulary()
        .decode(pa.array([row.ids for row in encoded]))
        .to_pylist()
    )
    assert sorted(decoded) == sorted(row.text.encode() for row in mixed)
    assert [row.decoded_sha256 for row in encoded] == [
        hashlib.sha256(data).hexdigest() for data in decoded
    ]
    epoch_counts = Counter(row.doc_id for row in mixed)
    assert max(epoch_counts.values()) == 2
    expected_epochs = [
        (doc_id, epoch)
        for doc_id in epoch_counts
        for epoch in range(epoch_counts[doc_id])
    ]
    assert sorted((row.doc_id, row.epoch) for row in encoded) == sorted(expected_epochs)
    assert_same_rows(corpus_pipeline.run(spark, tables), map(tuple, encoded))


def test_resume_runs_only_remaining_stages(spark, data_root, tmp_path, monkeypatch):
    def failing_stage(spark, docs, sf_dir):
        raise InterruptedError

    def resume_with(stages):
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return corpus_pipeline.resume(spark, input_dir, str(tmp_path))

    input_dir, (*upstream_stages, (last_name, encode)) = (
        str(data_root / "sf0.001"),
        corpus_pipeline.STAGES,
    )
    with pytest.raises(InterruptedError):
        resume_with([*upstream_stages, (last_name, failing_stage)])
    completed_stages = [(name, failing_stage) for name, _ in upstream_stages]
    mixed_df = resume_with(completed_stages)
    encoded_df = resume_with([*completed_stages, (last_name, encode)])
    expected = [
        (row.doc_id, hashlib.sha256(row.text.encode()).hexdigest())
        for row in mixed_df.collect()
    ]
    assert expected
    assert_same_rows(encoded_df.select("doc_id", "decoded_sha256"), expected)


def test_handles_edge_case_rows_column_name_collisions_and_empty_input(spark, tables):
    column_types = {"lang": "string", "source": "string", "n_chars": "long"}
    null_columns = {name: lit(None).cast(dtype) for name, dtype in column_types.items()}
    colliding_columns = dict.fromkeys(
        ["score", "node", "secrets", "domain", "epoch", "ids"], lit(1)
    )
    docs = documents(spark, edge_case_rows()).withColumns(
        null_columns | colliding_columns
    )
    raw, non_toxic, deduplicated, redacted, mixed, encoded = collect_stage_results(
        spark, docs, tables
    )
    assert len(raw) == len(non_toxic) > len(deduplicated) == len(redacted)
    assert len(encoded) == len(mixed) > 0
    assert collect_stage_results(spark, docs.limit(0), tables) == [[]] * 6
