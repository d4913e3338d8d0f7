import random

import corpus_pipeline
from filmloom.workspace import materialize
from tests.llm.corpus import data_dir, replace_random_words, make_df, generate_text
from tests.support import collect_sorted_values

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
ITEMS_SCHEMA = "item_id bigint, text string"


def test_each_stage_removes_only_expected_records(spark, tmp_path):
    rng = random.Random(13)
    languages = ["en", "de", "fr"] * 15
    clean_texts = [generate_text(rng, 200, lang) for lang in languages]
    benchmark_item = generate_text(rng, 30)
    prefix = generate_text(rng, 40)
    suffix = generate_text(rng, 40)
    duplicate_passage = " ".join(clean_texts[3].split()[20:80])
    injected_texts = {
        100: None,
        101: "12345",
        102: clean_texts[0],
        103: replace_random_words(rng, clean_texts[0], 1),
        104: f"{prefix}\n\n{duplicate_passage}\t{suffix}\n",
        105: duplicate_passage,
        106: f"{generate_text(rng, 60)} {benchmark_item}",
        107: generate_text(rng, 100_000),
    }
    rows = [
        (n, text, lang, f"s{n % 2}", len(text))
        for n, (text, lang) in enumerate(zip(clean_texts, languages))
    ]
    rows += [
        rows[5],
        (None, clean_texts[6], None, None, None),
        *((n, text, None, None, None) for n, text in injected_texts.items()),
    ]
    input_dir = data_dir(
        tmp_path, benchmark=make_df(spark, [(1, benchmark_item)], ITEMS_SCHEMA)
    )

    removed_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = materialize(
            stage(
                spark, make_df(spark, rows, DOCUMENTS_SCHEMA, clashing=True), input_dir
            )
        )
        assert tuple(result.columns) == corpus_pipeline.COLUMNS
        input_ids, rows = {row[0] for row in rows}, collect_sorted_values(result)
        removed_ids_by_stage.append(input_ids - {row[0] for row in rows})
    assert removed_ids_by_stage == [{100, 101}, {102, 103}, {105}, {106}]
    deduplicated_text = f"{prefix}\n\n{suffix}\n"
    assert [row[1] for row in rows] == [
        clean_texts[6],
        *clean_texts,
        deduplicated_text,
        injected_texts[107],
    ]
    assert rows[-2] == (104, deduplicated_text, "en", None, len(deduplicated_text))

    mixed = collect_sorted_values(
        corpus_pipeline.mix_sources(
            spark, make_df(spark, rows[1:-2], DOCUMENTS_SCHEMA, True), input_dir
        ),
        "source",
    )
    assert mixed.count(("s0",)) == 2 * 23 and abs(len(mixed) - 1.5 * 45) <= 0.5


def test_rows_with_nulls_are_dropped_only_when_language_is_undetermined(
    spark, tmp_path
):
    rows = [
        (1, None, None, None, None),
        (2, "", None, None, None),
        (None, "word", None, None, None),
    ]
    input_dir = data_dir(
        tmp_path, benchmark=make_df(spark, [(None, None)], ITEMS_SCHEMA)
    )
    assert (
        collect_sorted_values(
            corpus_pipeline.keep_known_languages(
                spark, make_df(spark, rows, DOCUMENTS_SCHEMA), input_dir
            )
        )
        == rows[2:]
    )
    for _, stage in corpus_pipeline.STAGES[1:]:
        result = stage(spark, make_df(spark, rows, DOCUMENTS_SCHEMA), input_dir)
        assert set(collect_sorted_values(result, *corpus_pipeline.COLUMNS)) == set(rows)


def test_pipeline_handles_empty_input(spark, tmp_path):
    input_dir = data_dir(
        tmp_path,
        documents=make_df(spark, [], DOCUMENTS_SCHEMA),
        benchmark=make_df(spark, [], ITEMS_SCHEMA),
    )
    result = corpus_pipeline.run(spark, input_dir)
    assert (
        result.columns == [*corpus_pipeline.COLUMNS, "copy"] and result.collect() == []
    )
