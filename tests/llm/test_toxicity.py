from itertools import product
from zlib import crc32

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from meterbook.llm import queries
from meterbook.llm.toxicity import (
    PuTrainingConfig,
    train_toxicity_model,
    with_toxicity_score,
)
from tests.llm.corpus import (
    to_multiset,
    create_docs_df,
    read_input_rows,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def create_doc_ids_df(spark, doc_ids):
    return spark.createDataFrame(list(zip(doc_ids)), "doc_id long")


def held_out(doc_id):
    return crc32(str(doc_id).encode()) % 5 == 0


def test_held_out_recall_and_false_positive_rate(spark, data_root):
    input_dir = str(data_root / "sf0.1")
    scores_by_id = {
        row.doc_id: row for row in queries.toxicity_scores(spark, input_dir).collect()
    }
    assert len(scores_by_id) == len(read_input_rows(input_dir, "documents", "doc_id"))
    assert all(row.held_out == held_out(row.doc_id) for row in scores_by_id.values())
    labels = read_input_rows(input_dir, "labels", "doc_id", "toxic")
    confusion_matrix = to_multiset(
        (toxic, scores_by_id[d].predicted) for d, toxic in labels if held_out(d)
    )
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= 0.01 * confusion_matrix[0, 0]


def test_held_out_labels_and_metadata_do_not_affect_scores(spark, given_dir, tmp_path):
    labels = read_input_rows(given_dir, "labels", "doc_id", "toxic")
    flipped_labels = [
        {"doc_id": d, "toxic": toxic ^ held_out(d)} for d, toxic in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    docs_without_metadata = pq.read_table(
        f"{given_dir}/documents.parquet", columns=["doc_id", "text"]
    )
    pq.write_table(docs_without_metadata, tmp_path / "documents.parquet")
    before, after = (
        to_multiset(queries.toxicity_scores(spark, str(path)))
        for path in (given_dir, tmp_path)
    )
    assert before == after


def test_detects_unlabeled_toxic_documents_among_edge_case_rows(spark):
    # "Grumbl..." is a placeholder insult. Only a third of the toxic documents are labeled positive.
    insults = {n: f" You GRUMBL{'aeiou'[n % 5]}!" * 2 for n in range(100, 700, 4)}
    rows = [
        (n, generate_text(n, 40) + insults.get(n, "")) for n in range(100, 700)
    ] + make_edge_case_rows()
    docs_df = with_conflicting_columns(create_docs_df(spark, rows))
    positive_ids_df = create_doc_ids_df(spark, [*list(insults)[::3], 100, None, 9999])
    model = train_toxicity_model(
        docs_df, positive_ids_df, 0.25, PuTrainingConfig(shard_rows=250)
    )
    predictions_df = with_toxicity_score(docs_df, model).selectExpr(
        "doc_id", "score >= 0.5"
    )
    assert to_multiset(predictions_df) == to_multiset(
        (doc_id, doc_id in insults) for doc_id, _ in rows
    )


def test_rare_toxic_term_is_selected_over_more_frequent_neutral_terms(spark):
    # All words are synthetic, and "zorg" is a placeholder insult.
    neutral_text = " ".join(map("".join, product("abcdefghijklmnopqr", repeat=4)))
    rows = [(n, neutral_text) for n in range(7)]
    rows += [(n, "zorg zorg zorg" if n < 16 else "good day") for n in range(7, 200)]
    docs_df = create_docs_df(spark, rows)
    model = train_toxicity_model(docs_df, create_doc_ids_df(spark, range(13)), 0.08)
    assert model.terms.to_pylist() == ["zorg"]
    toxic_ids_df = (
        with_toxicity_score(docs_df, model).filter("score >= 0.5").select("doc_id")
    )
    assert to_multiset(toxic_ids_df) == to_multiset(zip(range(7, 16)))


@pytest.mark.parametrize("rows", [[], make_edge_case_rows()])
def test_scores_equal_prior_without_positive_examples(spark, rows):
    docs_df = create_docs_df(spark, rows)
    scores = with_toxicity_score(
        docs_df, train_toxicity_model(docs_df, create_doc_ids_df(spark, []), 0.2)
    ).collect()
    assert [row.score for row in scores] == pytest.approx([0.2] * len(rows))
