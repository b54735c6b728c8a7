"""Test the five-stage pipeline end to end on synthetic defects and edge cases."""

import struct
from collections import Counter
from pathlib import Path

from pyspark.sql.functions import col, lit, when
from tokenizers import Tokenizer

import corpus_pipeline
from screenreach.llm.queries import PACKING_TOKENIZER
from screenreach.llm.runtime import resolve_tokenizer_path
from screenreach.session import get_shared_folder
from tests.llm.corpora import create_corpus_df, generate_text, count_by_columns

PASSAGE = generate_text(50, 60)
CLEAN_ROWS = [
    (1, generate_text(1, 200)),
    (2, f"{generate_text(2, 90)} [{PASSAGE}]"),
    (3, generate_text(3, 9000, "de")),
]
DIRTY_ROWS = [
    *[(10, None), (11, ""), (12, "1 2 3")],
    *[(20, generate_text(1, 200).replace(" ", "\n")), CLEAN_ROWS[0]],
    (30, generate_text(1, 200) + " and more"),
    (40, f"{generate_text(4, 90)} ({PASSAGE})"),
    (None, generate_text(5, 90)),
]


def write_documents(spark, rows, output_dir: Path) -> list[str]:
    lang = when(col("doc_id") == 3, "de").when(col("doc_id") < 40, "en")
    docs_df = create_corpus_df(spark, rows).withColumns(
        {"lang": lang, "n_chars": lit(None).cast("long")}
    )
    docs_df.write.parquet(str(output_dir / "documents.parquet"))
    return docs_df.columns


def test_each_stage_removes_expected_content(spark, tmp_path, monkeypatch):
    columns = write_documents(spark, CLEAN_ROWS + DIRTY_ROWS, tmp_path)
    stage_inputs = []

    def spy_on_stage(stage):
        def run_stage(session, docs_df, folder):
            assert docs_df.columns == columns
            stage_inputs.append(count_by_columns(docs_df, "doc_id", "text"))
            return stage(session, docs_df, folder)

        return run_stage

    stages = [(name, spy_on_stage(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    pieces = corpus_pipeline.run(spark, str(tmp_path)).orderBy("piece").collect()

    assert stage_inputs[1:4] == [
        Counter(CLEAN_ROWS + DIRTY_ROWS[start:]) for start in (3, 5, 6)
    ]
    assert stage_inputs[4] == Counter(
        [*CLEAN_ROWS, (40, f"{generate_text(4, 90)} ()"), DIRTY_ROWS[-1]]
    )
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(PACKING_TOKENIZER))
    for doc_id, text in stage_inputs[4]:
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        packed_ids = b"".join(row.ids for row in pieces if row.doc_id == doc_id)
        assert packed_ids == struct.pack(f"<{len(ids)}I", *ids)


def test_empty_corpus_returns_no_pieces_and_leaves_few_scratch_tables(spark, tmp_path):
    write_documents(spark, [], tmp_path)
    existing_scratch_dirs = set(Path(get_shared_folder(spark)).glob("scratch-*"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
    assert (
        len(
            set(Path(get_shared_folder(spark)).glob("scratch-*"))
            - existing_scratch_dirs
        )
        <= 4
    )
    assert (tmp_path / "documents.parquet").exists()
