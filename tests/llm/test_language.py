import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from haulbook.llm import queries
from haulbook.llm.language import (
    LanguageTrainingConfig,
    hash_subwords,
    train_language_model,
)
from haulbook.llm.tables import read_corpus_table
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SCHEMAS,
    generate_random_text,
    table,
    create_texts_df,
    with_conflicting_columns,
)


def create_documents_df(spark, rows):
    return with_conflicting_columns(table(spark, SCHEMAS["documents"], rows))


def test_subwords_ignore_case_and_punctuation():
    buckets, offsets = hash_subwords(pa.array(["Été", "(été),", "42", "a"]))
    capitalized, punctuated, digits, single_letter = np.split(buckets, offsets[1:-1])
    assert capitalized.tolist() == punctuated.tolist() and (
        len(capitalized),
        len(digits),
        len(single_letter),
    ) == (12, 0, 4)


def test_query_is_accurate_without_leaking_held_out_labels(spark, medium_dir, tmp_path):
    documents = pq.read_table(f"{medium_dir}/documents.parquet").to_pylist()
    held_out_labels = {
        row["doc_id"]: row["lang"]
        for row in documents
        if zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1
    }
    masked_documents = [
        row | {"lang": "leak"} if row["doc_id"] in held_out_labels else row
        for row in documents
    ]
    pq.write_table(
        pa.Table.from_pylist(masked_documents), tmp_path / "documents.parquet"
    )
    predictions = queries.languages(spark, str(tmp_path)).collect()
    assert (
        len(predictions) == len(documents)
        and {row.doc_id for row in predictions if row.held_out}
        == held_out_labels.keys()
    )
    assert (
        np.mean(
            [
                row.accepted and row.lang_pred == held_out_labels[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.97
    )


def test_short_text_scores_are_calibrated_and_low_confidence_is_rejected(
    spark, medium_dir
):
    documents_df = read_corpus_table(spark, medium_dir, "documents")
    model = train_language_model(
        documents_df.filter("doc_id % 2 = 0"), LanguageTrainingConfig(max_documents=300)
    )
    words_df = documents_df.filter("doc_id % 2 = 1").selectExpr(
        "lang", "explode(slice(split(text, ' '), -4, 4)) AS text"
    )
    outcomes = collect_sorted_rows(
        model.predict(words_df).selectExpr("score", "lang = lang_pred", "accepted")
    )
    score, correct, accepted = np.array(outcomes, float).T
    assert score.mean() == pytest.approx(correct.mean(), abs=0.08)
    assert correct[accepted == 1].mean() > correct[accepted == 0].mean() + 0.2


def test_label_noise_does_not_cause_false_rejections(spark, medium_dir):
    documents_df = read_corpus_table(spark, medium_dir, "documents")
    model = train_language_model(
        documents_df.selectExpr(
            "doc_id", "text", "if(doc_id % 12 = 0, 'fr', lang) AS lang"
        )
    )
    assert (
        model.predict(documents_df).filter("accepted AND lang_pred = lang").count()
        > 0.98 * documents_df.count()
    )


def test_edge_case_rows(spark, without_broadcasts):
    rng = random.Random(1)
    alphabets = {"aa": "abcde", "zz": "vwxyz"}
    rows = [
        (n, generate_random_text(rng, 30, alphabets[lang]), lang)
        for n, lang in enumerate(["aa"] * 200 + ["zz"] * 10)
    ]
    rows += [
        rows[0],
        (None, "abc", "lost"),
        (300, "abc", None),
        (301, "123", "digits"),
        (302, None, "none"),
    ]
    model = train_language_model(
        create_documents_df(spark, rows), LanguageTrainingConfig(max_documents=40)
    )
    assert model.languages == ("aa", "zz")

    long_text = f"{generate_random_text(rng, 1000, 'abcde')} {generate_random_text(rng, 200_000, 'vwxyz')}"
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        generate_random_text(rng, 30, "абвгд"),
        "abc bad",
        "abc bad",
    ]
    predictions = collect_sorted_rows(
        model.predict(create_texts_df(spark, enumerate(texts))),
        "doc_id",
        "lang_pred",
        "score",
        "accepted",
    )
    assert {row[1:] for row in predictions if row[0] in (0, 1, 2, 4)} == {
        ("und", 0, False)
    }
    assert (
        predictions[6][1] == "zz"
        and predictions[6][3]
        and predictions[7][1] != "und"
        and not predictions[7][3]
    )
    assert predictions[8][1:] == predictions[9][1:] and predictions[8][1] == "aa"
    assert collect_sorted_rows(
        model.keep(create_texts_df(spark, enumerate(texts))), "doc_id"
    ) == [row[:1] for row in predictions if row[3]]


@pytest.mark.parametrize(
    "rows, expected",
    [([], []), ([(1, "abc", None)], ["und"]), ([(1, "abc", "aa")], ["aa"])],
)
def test_empty_or_minimal_training_data(spark, rows, expected):
    documents_df = create_documents_df(spark, rows)
    assert [
        row.lang_pred
        for row in train_language_model(documents_df).predict(documents_df).collect()
    ] == expected
