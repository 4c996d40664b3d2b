import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_documents,
    make_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_column, list_data_files, collect_rows, stopping_at
from voltfare import cli
from voltfare.llm import jobs, packing
from voltfare.llm.packing import SequenceConfig
from voltfare.llm.stages import run_stages
from voltfare.sources import files
from voltfare.sources.folder import Folder
from voltfare.streaming.running import ChangedInputError


def test_each_stage_processes_previous_stage_output(spark, tmp_path, out_dir):
    clean_docs = {
        n: (generate_text(n, 300, lang), lang)
        for n, lang in enumerate(["en", "de", "fr"] * 10)
    }
    long_text = generate_text(50, 20_000)
    passage = generate_text(51, 60)
    # Low-quality documents are synthesized by corrupting clean text.
    injected_docs = [
        (40, None),
        (41, "1234 5678 " * 40),
        (42, generate_text(42).replace(" ", " | ")),
        (43, generate_text(43, 20)),
        (44, long_text),
        (44, long_text),
        (45, long_text + " Thing."),
        (46, clean_docs[0][0]),
        (47, f"{generate_text(47)}\n{passage}"),
        (None, f"{passage} {generate_text(48)}"),
    ]
    rows = [(n, text, lang, "web", len(text)) for n, (text, lang) in clean_docs.items()]
    rows += [(n, text, None, None, None) for n, text in injected_docs]
    input_df = with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, rows))
    input_df.write.parquet(str(tmp_path / "documents.parquet"))
    with stopping_at(packing, "pack"):
        corpus_pipeline.run(spark, str(tmp_path), out_dir)
    completed_files = list_data_files(out_dir, "substring_dedup")
    pieces = collect_rows(
        corpus_pipeline.run(spark, str(tmp_path), out_dir), "doc_id", "piece"
    )
    assert (
        completed_files
        and list_data_files(out_dir, "substring_dedup") == completed_files
    )

    retained_ids_by_stage = {
        "language_id": [42, 43, 44, 44, 45, 46, 47, None],
        "quality_rules": [44, 44, 45, 46, 47, None],
        "simhash_near_dedup": [44, 47, None],
        "substring_dedup": [44, 47, None],
    }
    for name, ids in retained_ids_by_stage.items():
        stage_df = spark.read.parquet(f"{out_dir}/{name}.parquet")
        stage_rows = collect_rows(stage_df, "doc_id")
        assert stage_df.dtypes == input_df.dtypes and [
            row["doc_id"] for row in stage_rows
        ] == [*clean_docs, *ids]

    texts = [
        *(text for text, _ in clean_docs.values()),
        long_text,
        generate_text(47),
        generate_text(48),
    ]
    assert [row["text"] for row in stage_rows] == texts
    assert [row["n_chars"] for row in stage_rows] == [
        None if t is long_text else len(t) for t in texts
    ]
    encoded = brute_force.token_ids(SequenceConfig.tokenizer_path, texts)
    expected = [id_ for ids in encoded for id_ in (*ids, 1)]
    assert (
        np.frombuffer(b"".join(row["token_ids"] for row in pieces), "<u4").tolist()
        == expected
    )


@pytest.mark.parametrize(
    ("stage", "left"), list(zip(corpus_pipeline.STAGES, [0, 0, 1, 2, 2]))
)
def test_stages_handle_empty_input_and_all_null_rows(spark, stage, left):
    _, stage_fn = stage
    assert stage_fn(spark, make_documents(spark, []), "").isEmpty()
    nulls_df = make_df(spark, DOCUMENTS_SCHEMA, [(None,) * 5] * 2).withColumn(
        "void", F.lit(None)
    )
    assert len(stage_fn(spark, nulls_df, "").collect()) == left


def test_short_texts_left_by_substring_dedup_are_retained_and_packed(spark):
    passage = generate_text(1, 60)
    input_df = make_documents(spark, [passage, f"{passage} a"])
    deduped_df = corpus_pipeline.cut_repeated_passages(spark, input_df, "")
    assert collect_column(deduped_df, "text", "doc_id") == ["", "a"]
    assert collect_column(
        corpus_pipeline.pack_sequences(spark, deduped_df, ""), "length", "doc_id"
    ) == [1, 2]


@pytest.mark.parametrize("stopped", [1, 2, 3])
def test_rerun_skips_completed_stages_and_rejects_changed_inputs(
    spark, tmp_path, out_dir, stopped
):
    def halve(spark, docs, data_dir):
        input_counts.append(docs.count())
        return docs.filter(F.col("doc_id") < input_counts[-1] / 2)

    def run(names):
        return run_stages(
            [(name, halve) for name in names], str(tmp_path), Folder(spark, out_dir)
        )

    input_counts = []
    expected_counts = [8, 4, 2]
    corpus = Folder(spark, str(tmp_path))
    corpus.write("documents", make_documents(spark, ["a"] * 8))
    with stopping_at(files, "rename", stopped):
        run("abx")
    assert run("abc").count() == run("abc").count() == 1
    assert input_counts == expected_counts[:stopped] + expected_counts[stopped - 1 :]

    with pytest.raises(ChangedInputError):
        run("acb")
    corpus.write("documents", make_documents(spark, ["b"] * 8))
    with pytest.raises(ChangedInputError):
        run("abc")


def test_cli_help_lists_corpus_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"], [jobs])
    help_text = capsys.readouterr().out
    assert len(cli.discover_jobs([jobs])) == 16 and all(
        name in help_text for name in cli.discover_jobs([jobs])
    )
