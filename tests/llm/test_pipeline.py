"""End-to-end tests of the five pipeline stages, each run on the previous stage's output."""

import pytest

import corpus_pipeline
from tests.llm.support import index_by_doc_id, generate_text, read, write_data_dir

STAGE_NAMES = [name for name, _ in corpus_pipeline.STAGES]


def stage_results(spark, data_dir, output_dir):
    corpus_pipeline.run(spark, data_dir, str(output_dir))
    return {name: spark.read.parquet(str(output_dir / name)) for name in STAGE_NAMES}


def test_each_stage_removes_only_expected_content(spark, tmp_path):
    footer = "All rights reserved by the authors."
    benchmark_text = generate_text(900, 30)
    long_text = generate_text(901, 4000)
    texts = {n: generate_text(n, 120, line_words=30) for n in range(200)}
    # Synthetic data: a single made-up insult marks a document as toxic.
    toxic_ids = set(range(0, 200, 4))
    texts |= {n: texts[n].replace(" ", " grumblewort ", 1) for n in toxic_ids}
    texts |= {
        201: f"{generate_text(201, 90)}\n{footer}",
        202: f"{generate_text(202, 90)}\n{footer[:-1]}!",
    }
    texts |= {
        203: texts[1],
        204: long_text,
        205: f"{long_text} afterword",
        206: f"{generate_text(206, 50)} {benchmark_text}",
    }
    data_dir = write_data_dir(
        tmp_path,
        documents=[
            {"doc_id": n, "text": text, "n_chars": len(text)}
            for n, text in texts.items()
        ],
        labels=[{"doc_id": n, "toxic": int(n in toxic_ids)} for n in range(150)],
        benchmark=[{"item_id": 1, "text": benchmark_text}],
    )

    *filtered_dfs, pieces_df = stage_results(spark, data_dir, tmp_path / "out").values()
    ids_by_stage = [set(texts), *[index_by_doc_id(df).keys() for df in filtered_dfs]]
    assert [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ] == [toxic_ids, {203}, {205}, {206}]
    final_rows = index_by_doc_id(filtered_dfs[-1])
    assert final_rows[201]["text"] == texts[201]
    assert (final_rows[202]["text"], final_rows[202]["n_chars"]) == (
        generate_text(202, 90),
        len(generate_text(202, 90)),
    )
    assert {piece.doc_id for piece in pieces_df.collect()} == ids_by_stage[-1]


@pytest.mark.parametrize("kind", ["odd", "empty"])
def test_handles_edge_case_rows_and_preserves_extra_columns(
    spark, folders, tmp_path, kind
):
    *filtered_dfs, pieces_df = stage_results(spark, folders[kind], tmp_path).values()
    input_df = spark.read.parquet(f"{folders[kind]}/documents.parquet")
    doc_ids = {row["doc_id"] for row in read(folders[kind], "documents")} - {None}
    for df in filtered_dfs:
        assert df.schema == input_df.schema
        rows = index_by_doc_id(df)
        assert rows.keys() <= doc_ids and all(
            row["score"] == "extra" for row in rows.values()
        )
        doc_ids = rows.keys()
    assert {piece.doc_id for piece in pieces_df.collect()} == doc_ids
    assert len(doc_ids) > 20 if kind == "odd" else not doc_ids
