import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from meterbook.llm.queries import read_table
from meterbook.sinks.scratch import materialize
from tests.llm import brute_force
from tests.llm.corpus import (
    to_multiset,
    digest,
    create_docs_df,
    read_input_rows,
    make_edge_case_rows,
    with_conflicting_columns,
)


def run_each_stage(spark, docs_df, input_dir):
    results = []
    for name, stage in corpus_pipeline.STAGES:
        results.append(
            materialize(
                stage(spark, results[-1] if results else docs_df, input_dir), name
            )
        )
    assert all(result.dtypes == docs_df.dtypes for result in results[:-1])
    return results


def test_each_stage_processes_previous_stage_output(spark, given_dir):
    *stage_dfs, encoded_df = run_each_stage(
        spark, read_table(spark, given_dir, "documents"), given_dir
    )
    high_quality, line_deduped, near_deduped, decontaminated = (
        dict(df.select("doc_id", "text").collect()) for df in stage_dfs
    )

    labels = read_input_rows(given_dir, "labels", "doc_id", "quality")
    assert sum(
        (doc_id in high_quality) == quality for doc_id, quality in labels
    ) >= 0.99 * len(labels)
    assert line_deduped == {
        row[0]: row[3]
        for row in brute_force.remove_duplicate_lines(high_quality.items())
    }
    assert stage_dfs[1].filter("n_chars != length(text)").isEmpty()
    assert near_deduped == {
        row[2]: line_deduped[row[2]]
        for row in brute_force.near_copies(line_deduped.items())
    }
    benchmark_items = read_input_rows(given_dir, "benchmark", "item_id", "text")
    overlaps = brute_force.overlaps(near_deduped.items(), benchmark_items)
    assert decontaminated == {
        doc_id: near_deduped[doc_id] for doc_id, _, n_hit, _ in overlaps if not n_hit
    }
    assert to_multiset(encoded_df["doc_id", "decoded_sha256"]) == to_multiset(
        zip(decontaminated, map(digest, decontaminated.values()))
    )
    assert to_multiset(corpus_pipeline.run(spark, given_dir)) == to_multiset(encoded_df)


@pytest.mark.parametrize("rows", [[], make_edge_case_rows()])
def test_all_stages_handle_edge_cases_and_empty_input(spark, rows, tmp_path):
    labels_df = spark.createDataFrame([], "doc_id long, quality int")
    benchmark_df = create_docs_df(spark, [(1, "one")])
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    benchmark_df.toDF("item_id", "text").write.parquet(f"{tmp_path}/benchmark.parquet")
    null_string = F.lit(None).cast("string")
    metadata = {
        "lang": null_string,
        "source": null_string,
        "n_chars": null_string.cast("long"),
    }
    docs_df = with_conflicting_columns(
        create_docs_df(spark, rows).withColumns(metadata)
    )
    encoded_df = run_each_stage(spark, docs_df, str(tmp_path))[-1]
    expected_ids = [1, 5, 6, 7, 7, None, -8, 2**62] if rows else []
    assert to_multiset(encoded_df.select("doc_id")) == to_multiset(zip(expected_ids))
