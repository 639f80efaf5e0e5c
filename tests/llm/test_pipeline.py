import corpus_pipeline
from meterhouse.sources.scratch import materialize
from tests.llm.support import (
    replace_random_words,
    make_random_text,
    table,
    write_tables,
)
from tests.support import assert_rows, collect_tuples


def test_each_stage_drops_only_expected_documents(spark, tmp_path, long_text):
    benchmark_text = make_random_text(30, 1000)
    clean_rows = [
        (doc_id, make_random_text(150 + doc_id, doc_id), "en", "web", 1)
        for doc_id in range(1, 31)
    ]
    edge_case_rows = [
        (None, make_random_text(160, 500)),
        (1, make_random_text(170, 501)),
        (31, long_text),
    ]
    dropped_by_stage = {
        "quality": [
            (100, None),
            (101, ""),
            *((doc_id, "BUY!! " * (doc_id - 101)) for doc_id in range(102, 130)),
        ],
        "exact_dedup": [
            clean_rows[0],
            (200, clean_rows[1][1].replace(" ", "\t", 1)),
            edge_case_rows[0],
        ],
        "near_dedup": [
            (300, replace_random_words(clean_rows[2][1], 1, 1)),
            (None, replace_random_words(clean_rows[2][1], 1, 2)),
        ],
        "decontamination": [
            (
                400,
                f"{make_random_text(100, 502)} {benchmark_text} {make_random_text(50, 503)}",
            )
        ],
    }
    labels = [(row[0], 1) for row in clean_rows] + [
        (row[0], 0) for row in dropped_by_stage["quality"]
    ]
    data_dir = write_tables(
        spark, tmp_path, {"labels": labels, "benchmark": [(1, benchmark_text)]}
    )

    docs = table(
        spark,
        "documents",
        clean_rows + edge_case_rows + sum(dropped_by_stage.values(), []),
    )
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        docs = materialize(stage(spark, docs, data_dir))
        del dropped_by_stage[name]
        expected_df = table(
            spark,
            "documents",
            clean_rows + edge_case_rows + sum(dropped_by_stage.values(), []),
        )
        assert docs.dtypes == expected_df.dtypes
        assert_rows(docs, collect_tuples(expected_df))
    assert_rows(
        pack(spark, docs, data_dir).where("start = 0").select("doc_id"),
        [row[:1] for row in clean_rows + edge_case_rows],
    )


def test_empty_input_returns_no_sequences(spark, no_data):
    assert corpus_pipeline.run(spark, no_data).collect() == []


def test_near_duplicates_are_removed_at_or_above_80_percent_similarity(spark, no_data):
    # Each original has 100 shingles, and its near-duplicate is truncated to 82, 80 or 79 of them.
    originals = [(overlap, make_random_text(104, overlap)) for overlap in (82, 80, 79)]
    near_duplicates = [
        (100 + overlap, make_random_text(overlap + 4, overlap))
        for overlap, _ in originals
    ]
    deduplicated_df = corpus_pipeline.remove_near_copies(
        spark, table(spark, "documents", originals + near_duplicates), no_data
    )
    assert_rows(deduplicated_df.select("doc_id"), zip([79, 80, 82, 179]))
