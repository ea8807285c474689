import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from poolspeed.llm.bpe import decode_ids
from poolspeed.llm.files import resolve_vocabulary_file
from poolspeed.llm.frames import materialize
from poolspeed.llm.mixing import schedule_sources
from poolspeed.llm.queries import RANKS_FILE, read_corpus_table
from tests.llm.samples import SCHEMA, apply_random_edits, make_random_text


def write_labelled_dataset(spark, tmp_path, label_rows):
    labels = spark.createDataFrame(label_rows, "doc_id bigint, quality int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    return str(tmp_path)


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    # The low-quality documents and duplicates are synthetic test data.
    clean = {i: make_random_text(i, 150) for i in range(300)}
    repetitive = {300: None, 301: "too short", 302: "buy now " * 90}
    spam = {i: make_random_text(i, 150).replace(" ", "$$$ ") for i in range(310, 330)}
    duplicates = {
        330: clean[0],
        331: apply_random_edits(clean[1], 2, 1),
        332: apply_random_edits(clean[1], 1, 2),
    }
    texts = clean | repetitive | spam | duplicates
    rows = [
        (i, text, "en", "hot" if i >= 60 else f"s{i % 3}") for i, text in texts.items()
    ]
    data_dir = write_labelled_dataset(
        spark, tmp_path, [(i, int(i in clean)) for i in range(0, 330, 2)]
    )

    docs, ids_by_stage = spark.createDataFrame(rows, SCHEMA), []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == ["doc_id", "text", "lang", "source"]
        docs = materialize(stage(spark, docs, data_dir), name)
        ids_by_stage.append({row.doc_id for row in docs.select("doc_id").collect()})
    assert ids_by_stage[:3] == [
        {*clean, *spam, *duplicates},
        {*clean, *duplicates},
        {*clean},
    ]
    assert {*range(60)} < ids_by_stage[3] == ids_by_stage[4]
    # The hot source is weighted at 17.1 blocks per 3 blocks of each other source, and is
    # scheduled until their fourth block is due.
    assert 17 <= (len(ids_by_stage[3]) - 60) / 8 <= 17.1 * 4 / 3


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, tmp_path, odd, no_documents, name, stage
):
    data_dir = write_labelled_dataset(spark, tmp_path, [(13, 1), (12, 0), (None, None)])
    conflicting_cols = {
        column: F.lit("mine") for column in ("kept", "row", "key", "slot", "quality")
    }
    docs = odd.withColumns(conflicting_cols)
    result_df = materialize(stage(spark, docs, data_dir), name)
    assert set(result_df.select(*conflicting_cols).collect()) == {
        ("mine",) * len(conflicting_cols)
    }
    assert result_df.where("doc_id = 13").count() == 1
    assert stage(spark, no_documents, data_dir).collect() == []


def test_tokenization_preserves_mixture_order(spark, sample_dir, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    docs = read_corpus_table(spark, sample_dir, "documents")
    scheduled_df = (
        schedule_sources(docs).where("selected").orderBy("position").select("doc_id")
    )
    for name, stage in corpus_pipeline.STAGES[-2:]:
        docs = materialize(stage(spark, docs, sample_dir), name)
        assert len(docs.inputFiles()) > 1
    expected = [
        (position, row.doc_id) for position, row in enumerate(scheduled_df.collect())
    ]
    assert sorted(docs.select("position", "doc_id").collect()) == expected


def test_output_decodes_to_distinct_input_documents(spark, sample_dir):
    encoded_df = corpus_pipeline.run(spark, sample_dir)
    rows = decode_ids(encoded_df, resolve_vocabulary_file(RANKS_FILE)).collect()
    texts = dict(
        read_corpus_table(spark, sample_dir, "documents")["doc_id", "text"].collect()
    )
    assert len(texts) / 2 < len({row.decoded for row in rows}) == len(rows) < len(texts)
    assert all(row.decoded.decode() == texts[row.doc_id] for row in rows)
    assert all(
        row.n_tokens == len(row.token_ids) and row.decodes_exactly for row in rows
    )
