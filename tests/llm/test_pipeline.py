"""End-to-end pipeline tests on a corpus with cases injected for each stage. All texts and addresses are synthetic."""

from collections import Counter

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from affinity.llm.queries import read_table
from affinity.llm.tokenizing import load_default_tokenizer
from tests.llm.support import (
    EDGE_CASE_DOCS,
    replace_random_words,
    generate_text,
    write_corpus,
)
from tests.support import to_multiset


def test_each_stage_affects_only_its_target_documents(spark, tmp_path, reports):
    toxic_docs = [
        (
            doc_id,
            f"{generate_text(doc_id, 20)} grobnak {generate_text(doc_id + 50, 20)} snivwit",
        )
        for doc_id in range(100, 130)
    ]
    clean_docs = [(doc_id, generate_text(doc_id, 120)) for doc_id in range(200, 300)]
    question = generate_text(400, 15)
    injected_docs = [
        (1, f"{clean_docs[0][1]} grobnak snivwit"),
        (301, clean_docs[1][1]),
        (302, replace_random_words(clean_docs[2][1], 1, 1)),
    ]
    injected_docs += [
        (303, f"{generate_text(401, 40)} {question}"),
        (304, "mail me at me@mail.example"),
    ]
    labels = [(doc_id, 1, int(doc_id < 200)) for doc_id, _ in toxic_docs + clean_docs]
    docs = toxic_docs + clean_docs + injected_docs + EDGE_CASE_DOCS
    folder = write_corpus(
        tmp_path, documents=docs, labels=labels, benchmark=[(1, question)]
    )

    packed_df = corpus_pipeline.run(spark, folder)
    input_df = read_table(spark, folder, "documents")
    assert [entry["table"] for entry in reports("stored")] == [
        name for name, _ in corpus_pipeline.STAGES
    ]
    stage_dfs = [
        spark.read.parquet(entry["folder"]) for entry in reports("stored")[:-1]
    ]
    assert all(df.schema == input_df.schema for df in stage_dfs)

    snapshots = [to_multiset(df) for df in (input_df, *stage_dfs)]
    affected_ids = [
        Counter(row[0] for row in (before - after).elements())
        for before, after in zip(snapshots, snapshots[1:])
    ]
    expected = [
        [1, *dict(toxic_docs)],
        [301, 302, -3, 2**40, 2**40 + 1, None],
        [303],
        [304],
    ]
    assert affected_ids == list(map(Counter, expected))
    assert [row[:4] for row in snapshots[-1] - snapshots[0]] == [
        (304, "mail me at [EMAIL]", None, 18)
    ]
    assert to_multiset(packed_df.where("piece = 0").select("doc_id")) == Counter(
        row[:1] for row in snapshots[-1].elements()
    )


def test_cli_writes_sequences_that_decode_to_cleaned_texts(
    spark, tmp_path, monkeypatch
):
    docs = [
        (1, generate_text(1, 200)),
        (2, generate_text(1, 200)),
        (3, "mail me at me@mail.example"),
        (4, None),
        (5, generate_text(5, 300)),
    ]
    output_path = str(tmp_path / "sequences")
    monkeypatch.setattr(
        "sys.argv",
        [
            "pipeline",
            write_corpus(tmp_path, documents=docs),
            output_path,
            "--sequences",
        ],
    )
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda name: spark)
    corpus_pipeline.main()

    tokenizer = Tokenizer.from_file(load_default_tokenizer())
    decoded_docs = [
        (doc_id, tokenizer.decode(token_ids[:-1].tolist()))
        for row in spark.read.parquet(output_path).collect()
        for doc_id, token_ids in zip(
            row.doc_ids, np.split(np.frombuffer(row.ids, "<u4"), np.cumsum(row.lengths))
        )
    ]
    assert sorted(decoded_docs) == [
        docs[0],
        (3, "mail me at [EMAIL]"),
        (4, ""),
        docs[4],
    ]


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
