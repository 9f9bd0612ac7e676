"""Tests that each corpus pipeline stage removes exactly the test data injected for it."""

from pyspark.sql import functions as F
from pyspark.sql.functions import length

import corpus_pipeline
from holdfast.llm import decontamination
from holdfast.llm.chunks import chunks
from holdfast.scratch import materialize
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    create_labels_df,
    prose,
    with_conflicting_columns,
)
from tests.llm.test_toxicity import TRAINING_LABELS, ROWS

PASSAGE, ITEM = prose(2000, 60), prose(2001, 30)
INJECTED_ROWS = [
    (1000, f"first\n{PASSAGE}"),
    (1001, f"{prose(2002, 20)}\n{PASSAGE}"),
    (1002, f"first\n{PASSAGE}"),
    (1003, prose(2003, 2000)),
    (1004, prose(2003, 2000) + " again"),
    (1005, f"{prose(2004, 100)} {ITEM}"),
    (1006, f"pasted {PASSAGE} into a line"),
    (1007, prose(2003, 2000).replace("a", "A") + " again"),
]


def create_data_dir(spark, data_dir, rows: list[tuple]) -> str:
    tables = {
        "documents": create_documents_df(spark, rows).withColumn(
            "n_chars", length("text").cast("long")
        ),
        "labels": create_labels_df(spark, TRAINING_LABELS).withColumnRenamed(
            "label", "toxic"
        ),
        "benchmark": create_documents_df(spark, [(1, ITEM)]).withColumnRenamed(
            "doc_id", "item_id"
        ),
    }
    for name, df in tables.items():
        with_conflicting_columns(df).write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def test_each_stage_removes_only_expected_content(spark, tmp_path, encode):
    data_dir = create_data_dir(spark, tmp_path, ROWS + INJECTED_ROWS + EDGE_CASE_ROWS)
    docs_df, removed_ids_by_stage = (
        spark.read.parquet(f"{data_dir}/documents.parquet"),
        {},
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs_df, data_dir))
        assert output_df.dtypes == docs_df.dtypes
        removed_df = docs_df.select("doc_id").exceptAll(output_df.select("doc_id"))
        docs_df, removed_ids_by_stage[name] = output_df, [
            doc_id for doc_id, in collect_sorted_rows(removed_df)
        ]
    assert removed_ids_by_stage == {
        "toxicity": list(range(0, 600, 6)),
        "line_dedup": [1002, 1004],
        "simhash_near_dedup": [None, 1007, 9002, 9003, 9004],
        "decontamination": [1005],
    }
    line_deduped_df = docs_df.filter("doc_id = 1001").select(
        "text", "n_chars", "n_lines_removed"
    )
    assert collect_sorted_rows(line_deduped_df) == [
        (prose(2002, 20), len(prose(2002, 20)), "mine")
    ]
    word_deduped_df = docs_df.filter("doc_id = 1006").select("text", "n_chars")
    assert collect_sorted_rows(word_deduped_df) == [("pasted  into a line", 19)]
    n_packed_tokens = (
        corpus_pipeline.pack(spark, docs_df, data_dir).agg(F.sum("length")).first()[0]
    )
    assert n_packed_tokens == sum(
        len(encode(row.text)) + 1 for row in docs_df.collect()
    )


def test_decontamination_input_batches_are_under_4_mib(spark, tmp_path, monkeypatch):
    def chunk_with_size_check(texts):
        if texts.nbytes >= 4 << 20:
            raise ValueError(f"a batch of {texts.nbytes} bytes")
        return chunks(texts)

    monkeypatch.setattr(decontamination, "chunks", chunk_with_size_check)
    text_expr = "repeat(format_string('%10d', id), 10000) AS text"
    docs_df = spark.range(100, numPartitions=1).selectExpr("id AS doc_id", text_expr)
    clean_df = corpus_pipeline.remove_contaminated(
        spark, docs_df, create_data_dir(spark, tmp_path, [])
    )
    assert clean_df.count() == 100


def test_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, create_data_dir(spark, tmp_path, [])).collect() == []
    )
