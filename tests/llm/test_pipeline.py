import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from crosswind.llm.queries import PIECE_MODEL
from tests.helpers import make_df
from tests.llm.corpus import (
    generate_long_text,
    get_vocabulary_path,
    with_clashing_columns,
)

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
INTERNAL_COLUMN_NAMES = (
    "keep",
    "kept",
    "host",
    "path",
    "count",
    "row",
    "items",
    "contaminated",
    "replacements",
)


def write_corpus(output_dir, sample_dir, docs):
    for name in ("labels", "benchmark"):
        pq.write_table(
            pq.read_table(f"{sample_dir}/{name}.parquet"),
            output_dir / f"{name}.parquet",
        )
    pq.write_table(docs, output_dir / "documents.parquet")
    return str(output_dir)


def test_pipeline_applies_every_stage_and_keeps_clean_documents(
    spark, medium_dir, tmp_path
):
    sample = pq.read_table(f"{medium_dir}/documents.parquet")
    labelled = (
        sample.join(pq.read_table(f"{medium_dir}/labels.parquet"), "doc_id")
        .sort_by("doc_id")
        .to_pylist()
    )
    clean_texts = [
        row["text"]
        for row in labelled
        if (row["quality"], row["toxic"]) == (1, 0) and row["n_chars"] > 2000
    ]
    # With its word order reversed, a clean text still looks like prose but does not duplicate any other document.
    unique_texts = [
        " ".join(text.split(" ")[::-1])
        for text in dict.fromkeys(clean_texts)
        if not any(map(str.isdigit, text))
    ]
    benchmark_text = pq.read_table(f"{medium_dir}/benchmark.parquet")["text"][0].as_py()
    # The spam, insults and email address are synthetic test data.
    retained_rows = [
        (5000, unique_texts[0]),
        (5001, f"{unique_texts[1]} Write to jo.7@example.org"),
        (None, unique_texts[2]),
    ]
    dropped_rows = [
        (5000, unique_texts[0]),
        (5002, f"{unique_texts[0]} The end."),
        (5003, f"{unique_texts[3]} {benchmark_text}"),
        (5004, "BUY!! " * 200),
    ]
    dropped_rows += [
        (5005, f"{unique_texts[4]} You stupid idiot, you moron."),
        (5006, None),
        (5007, ""),
    ]
    extra_docs = pa.Table.from_pylist(
        [
            {"doc_id": doc_id, "text": text}
            for doc_id, text in retained_rows + dropped_rows
        ],
        sample.schema,
    )
    docs = pa.concat_tables([sample, extra_docs])
    for name in ("keep", "kept", "contaminated", "n_replaced"):
        docs = docs.append_column(name, pa.repeat("mine", len(docs)))

    rows = corpus_pipeline.run(
        spark, write_corpus(tmp_path, medium_dir, docs)
    ).collect()
    rows_by_id = {row.doc_id: row for row in rows}
    assert len(rows_by_id) == len(rows) > 0.55 * len(sample)
    assert set(rows_by_id) - set(sample["doc_id"].to_pylist()) == {5000, 5001, None}
    assert (
        rows_by_id[5000].text == unique_texts[0]
        and rows_by_id[5001].text.endswith(".org")
        and "jo.7@" not in rows_by_id[5001].text
    )
    reference_tokenizer = SentencePieceProcessor(
        model_file=get_vocabulary_path(PIECE_MODEL)
    )
    for row in rows:
        assert (row.ids, row.n_chars, row.round_trips) == (
            reference_tokenizer.encode(row.text),
            len(row.text),
            True,
        )
        assert row.keep == row.kept == row.contaminated == row.n_replaced == "mine"


@pytest.fixture(scope="module")
def unlabelled_dir(medium_dir, tmp_path_factory):
    """Write the sample benchmark and an empty labels table, so only texts without words are classified as junk."""
    data_dir = tmp_path_factory.mktemp("unlabelled")
    pq.write_table(
        pq.read_table(f"{medium_dir}/benchmark.parquet"), data_dir / "benchmark.parquet"
    )
    pq.write_table(
        pq.read_table(f"{medium_dir}/labels.parquet")[:0], data_dir / "labels.parquet"
    )
    return str(data_dir)


@pytest.mark.parametrize(
    "name, staying",
    [
        ("quality", [1, 1, 2, 3, None]),
        ("near_duplicates", [1, 3, 4, 5, None, None]),
        ("decontamination", [1, 1, 2, 3, 4, 5, None, None]),
        ("pii", [1, 1, 2, 3, 4, 5, None, None]),
        ("sentencepiece", [1, 1, 2, 3, 4, 5, None, None]),
    ],
)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, unlabelled_dir, name, staying
):
    input_rows = [
        (1, "Kalo mine."),
        (1, "Kalo mine."),
        (2, "Kalo mine."),
        (3, generate_long_text()),
        (4, ""),
        (5, None),
    ]
    input_rows += [(None, "Rusa tivo."), (None, None)]
    docs = with_clashing_columns(
        make_df(
            spark, DOCUMENTS_SCHEMA, [(*row, None, None, None) for row in input_rows]
        ),
        *INTERNAL_COLUMN_NAMES,
    )
    stage = dict(corpus_pipeline.STAGES)[name]

    result = stage(spark, docs, unlabelled_dir)
    rows = result.collect()
    assert sorted((row.doc_id for row in rows), key=str) == staying
    assert {(row.doc_id, row.text) for row in rows} <= set(input_rows)
    assert {row[column] for row in rows for column in INTERNAL_COLUMN_NAMES} == {"mine"}
    assert result.dtypes[: len(docs.columns)] == docs.dtypes
    assert result.columns == docs.columns or name == "sentencepiece"

    empty_result = stage(spark, docs.limit(0), unlabelled_dir)
    assert (empty_result.dtypes, empty_result.collect()) == (result.dtypes, [])
