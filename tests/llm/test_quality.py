import pytest
from pyspark.sql import functions as F

from meterbook.llm import queries
from meterbook.llm.quality import (
    CoTrainingConfig,
    drop_low_quality,
    train_quality_model,
    with_quality_scores,
)
from tests.llm.corpus import (
    to_multiset,
    create_docs_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def create_labels_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, quality int")


def with_null_metadata(docs_df):
    column_types = {"lang": "string", "source": "string", "n_chars": "long"}
    return docs_df.withColumns(
        {name: F.lit(None).cast(dtype) for name, dtype in column_types.items()}
    )


def test_held_out_accuracy_and_calibration(spark, data_root):
    input_dir = str(data_root / "sf0.1")
    docs_df, labels_df = (
        queries.read_table(spark, input_dir, name) for name in ("documents", "labels")
    )
    model = train_quality_model(
        docs_df, labels_df.filter("doc_id % 3 > 0"), CoTrainingConfig(shard_rows=4000)
    )
    scored_rows = (
        with_quality_scores(docs_df, model)
        .join(labels_df.filter("doc_id % 3 = 0"), "doc_id")
        .collect()
    )
    confusion_matrix = to_multiset(
        (row.quality, row.score >= 0.5) for row in scored_rows
    )
    assert confusion_matrix[1, False] <= 0.005 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.03 * confusion_matrix[0, False]
    assert abs(sum(row.score - row.quality for row in scored_rows)) < 0.01 * len(
        scored_rows
    )


def test_co_training_learns_quality_of_unlabelled_sources(spark):
    def make_row(doc_id, is_junk, source):
        text = (
            generate_text(doc_id, 60).replace(" ", "$$$ ")
            if is_junk
            else generate_text(doc_id, 60)
        )
        return doc_id, text, "en", source, 500

    rows = [make_row(n, n % 2, "known") for n in range(300)]
    rows += [make_row(n, n % 2, "mill" if n % 2 else "press") for n in range(300, 900)]
    docs_df = spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
    labels_df = create_labels_df(spark, ((n, 1 - n % 2) for n in range(300)))

    def average_metadata_scores(num_rounds):
        scored_df = with_quality_scores(
            docs_df,
            train_quality_model(
                docs_df, labels_df, CoTrainingConfig(exchanges=num_rounds)
            ),
        )
        return dict(scored_df.groupBy("source").avg("metadata_score").collect())

    baseline = average_metadata_scores(0)
    co_trained = average_metadata_scores(3)
    assert baseline["mill"] == pytest.approx(baseline["press"])
    assert co_trained["mill"] < 0.2 and co_trained["press"] > 0.8


def test_handles_edge_cases_and_conflicting_columns(spark):
    docs_df = with_conflicting_columns(
        with_null_metadata(create_docs_df(spark, make_edge_case_rows()))
    )
    labels = [
        (1, 0),
        (2, 0),
        (2, 0),
        (6, 1),
        (7, 1),
        (4, None),
        (None, 0),
        (5, 0),
        (5, 1),
        (99, 0),
    ]
    model = train_quality_model(docs_df, create_labels_df(spark, labels))
    scored_rows = with_quality_scores(docs_df, model).collect()
    assert len(scored_rows) == len(make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    filtered_df = drop_low_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert to_multiset(filtered_df.select("doc_id", "score")) == to_multiset(
        (row.doc_id, "score") for row in scored_rows if row.score >= 0.5
    )
    assert filtered_df.filter("doc_id = 6").count() == 2


@pytest.mark.parametrize("rows", [[], make_edge_case_rows()])
def test_keeps_all_rows_when_there_are_no_labels(spark, rows):
    docs_df = with_null_metadata(create_docs_df(spark, rows))
    assert drop_low_quality(
        docs_df, train_quality_model(docs_df, create_labels_df(spark, []))
    ).count() == len(rows)
