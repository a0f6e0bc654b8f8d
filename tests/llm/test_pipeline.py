from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from playmart import scratch
from playmart.llm import recipe
from tests.llm.corpus import replace_random_words, generate_text, make_docs_from_rows
from tests.support import to_multiset


def write_corpus(spark, data_dir, rows, labels):
    make_docs_from_rows(spark, *rows).write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_produces_expected_rows(spark, tmp_path):
    # A synthetic insult and email address, mixed with duplicates and edge-case rows.
    clean_rows = [(i, generate_text(i, 200), "abc"[i % 3]) for i in range(30)]
    edge_case_rows = [
        (40, None, "a"),
        (41, "", None),
        (None, "no id", "a"),
        (42, "write to kim@example.org", "a"),
    ]
    rows_to_drop = [
        (50, "you stupid m0r0n", "a"),
        (51, clean_rows[0][1], "b"),
        (52, replace_random_words(clean_rows[1][1], 1, 2), "c"),
        clean_rows[2],
    ]
    data_dir = write_corpus(
        spark,
        tmp_path,
        clean_rows + edge_case_rows + rows_to_drop,
        [(50, 1), (0, 0), (1, 0), (2, None)],
    )
    docs_df = recipe.documents(spark, data_dir)
    stage_outputs = [
        docs_df := scratch.materialize(stage(spark, docs_df, data_dir))
        for _, stage in corpus_pipeline.STAGES
    ]
    non_toxic, deduplicated, pseudonymized, mixed = (
        to_multiset(df, "doc_id", "text", "source") for df in stage_outputs[:-1]
    )

    assert non_toxic == Counter(clean_rows + edge_case_rows + rows_to_drop[1:])
    assert deduplicated == Counter(clean_rows + edge_case_rows)
    assert (
        list(deduplicated - pseudonymized) == [edge_case_rows[-1]]
        and pseudonymized.total() == deduplicated.total()
    )
    assert set(mixed) <= set(pseudonymized) and {
        mixed[row] for row in pseudonymized if row[2] == "a"
    } == {2}
    assert to_multiset(stage_outputs[-1].filter("start = 0"), "doc_id") == to_multiset(
        stage_outputs[-2], "doc_id"
    )
    assert all(
        df.columns == recipe.documents(spark, data_dir).columns
        for df in stage_outputs[:-1]
    )


@pytest.mark.parametrize("rows", [[], [(None, None, None)]])
def test_corpus_without_words_produces_no_sequences(spark, tmp_path, rows):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, rows, [])).isEmpty()


def test_run_leaves_only_final_output_in_scratch_dir(spark, tmp_path):
    # The email address is synthetic.
    data_dir = write_corpus(
        spark,
        tmp_path,
        [(1, "write to kim@example.org", "a"), (2, generate_text(2, 50), "a")],
        [],
    )
    scratch_dir = Path(scratch.get_shared_root(spark))
    existing_files = set(scratch_dir.rglob("*.parquet"))
    pieces_df = corpus_pipeline.run(spark, data_dir)
    assert {row.doc_id for row in pieces_df.collect()} == {1, 2}
    assert (
        len(
            {
                file.parent
                for file in set(scratch_dir.rglob("*.parquet")) - existing_files
            }
        )
        == 1
    )
