"""Tests for the decontamination, quality, toxicity, license and PII filters. All names, numbers and insults are synthetic."""

import random

import pytest

from affinity.llm import decontamination, queries
from affinity.llm.binomial import binomial_cdf
from affinity.llm.decontamination import remove_contaminated_spans, find_contamination
from affinity.llm.licenses import scan_licenses
from affinity.llm.quality import calibrate_cutoffs
from affinity.llm.sanitisation import SanitisationPolicy, find_personal_data
from affinity.llm.toxicity import score_toxicity
from affinity.sources.tables import create_local_df
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_DOCS,
    make_documents_df,
    replace_random_words,
    generate_text,
    write_corpus,
)
from tests.support import to_multiset, read_table_rows


def test_sharded_benchmark_produces_same_merged_spans(spark, both_plans):
    words = generate_text(1, 60).split()
    items = [
        (item_id, " ".join(words[item_id * 8 : item_id * 8 + 12]))
        for item_id in (0, 1, 2, 5)
    ]
    benchmark_df = create_local_df(spark, items, "item_id bigint, text string")
    docs_df = make_documents_df(
        spark,
        [(1, " ".join(words)), (2, " ".join(words[:5])), (3, " ".join(words[5:12]))],
    )
    actual_df = find_contamination(docs_df, benchmark_df, part_bytes=120)
    assert to_multiset(actual_df) == to_multiset(
        find_contamination(docs_df, benchmark_df)
    )
    assert sorted(
        actual_df.select("doc_id", "spans.start", "spans.end", "item_ids").collect()
    ) == [
        (1, [0, 40], [28, 52], ["0", "1", "2", "5"]),
        (2, [], [], []),
        (3, [], [], []),
    ]


def test_sharded_benchmark_checkpoints_only_matches_and_preserves_edge_case_rows(
    spark, monkeypatch
):
    checkpointed_dfs = []
    original_checkpoint = decontamination.checkpoint

    def checkpoint_spy(df):
        checkpointed_dfs.append(original_checkpoint(df))
        return checkpointed_dfs[-1]

    monkeypatch.setattr(decontamination, "checkpoint", checkpoint_spy)
    benchmark_df = create_local_df(
        spark,
        [(seed, generate_text(seed, 30)) for seed in (1, 2, 4)],
        "item_id bigint, text string",
    )
    docs_df = make_documents_df(
        spark,
        EDGE_CASE_DOCS
        + [(doc_id, generate_text(doc_id, 20)) for doc_id in range(10, 60)],
    ).coalesce(2)
    actual_df = find_contamination(docs_df, benchmark_df, part_bytes=150)
    assert to_multiset(actual_df) == to_multiset(
        find_contamination(docs_df, benchmark_df)
    )
    assert (
        len(checkpointed_dfs) > 2
        and max(df.count() for df in checkpointed_dfs)
        <= actual_df.where("size(spans) > 0").count()
        == 6
    )


def test_removes_contaminated_spans(spark):
    benchmark_df = create_local_df(
        spark, [(1, "what is two plus two")], "item_id bigint, text string"
    )
    docs_df = make_documents_df(
        spark, [(1, "Été: What is TWO, plus two? Four."), (2, None)]
    )
    assert sorted(remove_contaminated_spans(docs_df, benchmark_df).collect()) == [
        (1, "Été: ? Four."),
        (2, ""),
    ]


def test_cutoffs_meet_risk_bound_per_stratum_even_if_low_quality_documents_pass(spark):
    rows = [("clear", 0.5, 1)] * 300 + [("clear", 3.0, 0)] * 50
    rows += [("mixed", i % 100 / 50, 1) for i in range(1_000)] + [
        ("mixed", 0.5, 0)
    ] * 2_000
    rows += [(stratum, 0.5, 1) for stratum in ("thin", None) for _ in range(50)]
    labeled_df = create_local_df(
        spark,
        [(doc_id, doc_id, False, *row) for doc_id, row in enumerate(rows)],
        "doc_id bigint, variant bigint, base_failed boolean, stratum string, severity double, quality int",
    )
    cutoffs = {
        row.stratum: row
        for row in calibrate_cutoffs(labeled_df.drop("quality"), labeled_df).collect()
    }
    assert all(row.risk_bound <= 0.05 for row in cutoffs.values())
    assert (
        cutoffs["clear"].cutoff,
        cutoffs["clear"].n_good_rejected,
        cutoffs["clear"].pooled,
    ) == (1.0, 0, False)
    assert (
        cutoffs["mixed"].cutoff > 1.9
        and binomial_cdf(cutoffs["mixed"].n_good_rejected, 1_000, 0.05) <= 0.05 / 4
    )
    assert {
        (cutoffs[stratum].pooled, cutoffs[stratum].n_good) for stratum in ("thin", None)
    } == {(True, 100)}

    stricter_cutoffs = (
        calibrate_cutoffs(labeled_df.drop("quality"), labeled_df, error=0.02)
        .where("pooled")
        .collect()
    )
    assert 0.02 / 4 < 0.95**100 < 0.02 and [
        row.cutoff for row in stricter_cutoffs
    ] == [None, None]


def test_quality_predictions_match_held_out_labels(spark, folders, tmp_path):
    labels = read_table_rows(folders["medium"], "labels")
    docs = read_table_rows(folders["medium"], "documents", "doc_id", "text")
    folder = write_corpus(tmp_path, documents=docs, labels=labels[::2])
    predictions = {
        row.doc_id: row for row in queries.quality_rules(spark, folder).collect()
    }
    assert not any(row.base_failed and row.kept for row in predictions.values())
    prediction_label_pairs = [
        (predictions[doc_id].kept, label)
        for doc_id, label, _ in labels[1::2]
        if not predictions[doc_id].base_failed
    ]
    assert set(prediction_label_pairs) == {(True, 1), (False, 0)}


def test_toxicity_model_uses_only_training_labels_and_detects_toxicity_at_any_position(
    spark, tmp_path
):
    insults = ["grobnak", "snivwit", "blorch", "fnargle"]
    rng = random.Random(1)

    def generate_toxic_text(seed):
        return " ".join(
            f"{generate_text(3 * seed + i, 30)} {rng.choice(insults)}" for i in range(3)
        )

    docs = [
        (
            doc_id,
            (
                generate_toxic_text(doc_id)
                if doc_id % 6 == 0
                else generate_text(-doc_id - 9_000, 90)
            ),
        )
        for doc_id in range(600)
    ]
    duplicated_text = f"{generate_text(5_000, 60)} zebrafish quillwort marzipan {insults[0]} {insults[1]}"
    docs += [
        (6 * seed, replace_random_words(duplicated_text, seed, 1))
        for seed in range(100, 160)
    ]
    # Held-out labels are deliberately flipped to expose label leakage.
    labels = [
        (doc_id, 1, int((doc_id % 6 == 0) != brute_force.is_held_out(doc_id)))
        for doc_id, _ in docs
    ]
    folder = write_corpus(tmp_path, documents=docs, labels=labels)
    model = queries.train_toxicity_model(
        spark, queries.read_table(spark, folder, "documents"), folder
    )

    eval_docs = [doc for doc in docs[:600] if brute_force.is_held_out(doc[0])]
    eval_docs += [
        (-6, f"{generate_text(8, 20_000)} {generate_toxic_text(900).upper()}"),
        (-1, generate_text(8, 20_000)),
        (-2, None),
        (-3, ""),
    ]
    eval_docs += [(-4, "zebrafish and quillwort with marzipan")]
    scores = dict(score_toxicity(make_documents_df(spark, eval_docs), model).collect())
    assert all(
        score > 0.8 if doc_id % 6 == 0 else score < 0.1
        for doc_id, score in scores.items()
    )


def test_license_templates_tolerate_small_edits_but_require_key_phrases(spark):
    mit_text = (
        "Permission is hereby granted, free of charge, to any lucky person obtaining one copy of this software and "
        "associated documentation files, to deal in the Software without restriction"
    )
    expected = {
        mit_text: ["mit"],
        mit_text.replace("free of", "for a"): [],
        f"{generate_text(1, 20_000)}\nLicensed under the Apache License, Version 2.0.": [
            "apache-2.0"
        ],
        "the GNU Lesser General Public License, version 3": ["lgpl-3.0", "gpl"],
        "CC BY-NC-SA 4.0, all rights reserved. All rights reserved": [
            "cc-by",
            "cc-by-nc-sa-4.0",
            *["reserved"] * 2,
        ],
        "license version apache 0 2, mit der License": [],
        "ends with the MIT": [],
        "License starts here": [],
    }
    actual = sorted(
        scan_licenses(
            make_documents_df(spark, list(enumerate(expected))).coalesce(1)
        ).collect()
    )
    assert [[finding.label for finding in row.findings] for row in actual] == list(
        expected.values()
    )
    assert 0.7 < actual[0].findings[0].score < 1 and actual[2].findings[0][1:3] == (
        20_003,
        1.0,
    )


def test_quasi_identifiers_are_generalised_or_removed(spark):
    docs = [
        (doc_id, f"{generate_text(doc_id, 30)} write to the office")
        for doc_id in range(200)
    ]
    docs += [
        (
            200 + n,
            f"é{n} Quorblat of Zinzley: write to q@mail.example {generate_text(n, 20)} Quorblat",
        )
        for n in range(4)
    ]
    docs += [(210 + n, f"{generate_text(n, 9)} Zinzley") for n in range(2)]
    docs += [
        (220 + n, "Copied Flimsworth 4111 1111 1111 1111 and +1 10.0.0.255 55")
        for n in range(5)
    ]
    actual = find_personal_data(
        make_documents_df(spark, docs),
        SanitisationPolicy(reach=5, broader={"zinzley": "a town"}),
    )
    actual = {row.doc_id: row for row in actual.collect()}

    assert (
        actual[200].text
        == f"é0 [REMOVED] [REMOVED] a town: write to [EMAIL] {generate_text(0, 20)} [REMOVED]"
    )
    assert actual[200].spans[:3] == [
        ("email", 33, 47),
        ("generalised", 15, 22),
        ("removed", 3, 11),
    ]
    assert actual[220].text == "Copied Flimsworth [CARD] and [PHONE]"
    assert [span.kind for span in actual[220].spans] == ["ip", "card", "phone"]
    assert all(
        actual[doc_id][1:] == ([], text)
        for doc_id, text in docs
        if doc_id // 10 not in (20, 22)
    )


def test_quasi_identifier_is_removed_at_any_distance_from_identifier(spark):
    # The surname and email addresses are synthetic.
    docs = [(doc_id, generate_text(doc_id, 30)) for doc_id in range(1000)]
    docs += [
        (1000 + n, f"{generate_text(n, 9)} Quorblat q@mail.example") for n in range(10)
    ]
    docs += [
        (2000, f"Quorblat, {generate_text(20, 30)} q@mail.example"),
        (2001, f"{generate_text(21, 30)} q@mail.example"),
    ]
    actual = {
        row.doc_id: row
        for row in find_personal_data(make_documents_df(spark, docs)).collect()
    }

    assert actual[2000].text == f"[REMOVED], {generate_text(20, 30)} [EMAIL]"
    assert actual[2000].spans[1:] == [("removed", 0, 8)]
    assert actual[2001].text == f"{generate_text(21, 30)} [EMAIL]"


def test_disclosure_risk_is_computed_over_whole_documents(spark, both_plans):
    # The letters, surnames and email addresses are synthetic.
    def make_letter(name: str, body_seed: int, email: str) -> str:
        return f"{name}, {generate_text(0, 12)} {generate_text(body_seed, 30)} {generate_text(1, 12)} {email}"

    cases = [
        (make_letter("{}", n, "{}"), "Quorblat", "q@mail.example", "[REMOVED]")
        for n in range(3)
    ]
    cases += [
        (make_letter("{}", n, "{}"), "Zinzley", "z@mail.example", "[REMOVED]")
        for n in range(17)
    ]
    cases += [
        (f"{generate_text(n, 9)} {{}} {{}}", "Zinzley", "z@mail.example", "[REMOVED]")
        for n in range(3)
    ]
    cases += [
        (make_letter("{}", n, "{}"), "Vextrim", "v@mail.example", "[NAME]")
        for n in range(4)
    ]
    # A name that is part of an email address occurs in every document containing that address.
    cases += [
        (make_letter("{}", n, "{}"), "Plonket", "plonket@mail.example", "[REMOVED]")
        for n in range(3)
    ]
    cases += [
        (make_letter("{}", n, "{}"), "", "plonket@mail.example", "") for n in range(17)
    ]
    # Neither two distinct contexts nor a duplicated passage is enough to flag a term.
    cases += [
        (make_letter("{}", n % 2, "{}"), "Flimsworth", "z@mail.example", "Flimsworth")
        for n in range(6)
    ]
    passage = make_letter("{}", 3, "{}")
    cases += [
        (
            f"{generate_text(n, 9)} {'ka ' * 9}{passage}",
            "Drabbick",
            "d@mail.example",
            "Drabbick",
        )
        for n in range(5)
    ]
    # Different words adjacent to the term count as a distinct context.
    cases += [
        (
            f"{generate_text(n, 9)} {{}} {'ka ' * 30}{{}}",
            "Yarrick",
            "y@mail.example",
            "[REMOVED]",
        )
        for n in range(3)
    ]

    unrelated_texts = [generate_text(seed, 30) for seed in range(1000)] + [
        "Vextrim"
    ] * 2
    texts = [
        template.format(name, email) for template, name, email, _ in cases
    ] + unrelated_texts
    expected = [
        template.format(masked_name, "[EMAIL]") for template, _, _, masked_name in cases
    ] + unrelated_texts
    actual = sorted(
        find_personal_data(make_documents_df(spark, list(enumerate(texts)))).collect()
    )
    assert [row.text for row in actual] == expected
