import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from quarterbook.llm.queries import WORD_TOKENIZER
from quarterbook.scratch import materialize
from tests.llm import corpus
from tests.support.compare import collect_tuples


def write_data_folder(data_dir, rows, bad=()) -> str:
    doc_ids = pa.array([doc_id for doc_id, _ in rows], pa.int64())
    quality = pa.array([int(doc_id not in bad) for doc_id, _ in rows], pa.int32())
    pq.write_table(
        pa.table({"doc_id": doc_ids, "quality": quality}), data_dir / "labels.parquet"
    )
    return corpus.write_documents(data_dir, rows)


def test_pipeline_filters_deduplicates_and_packs_documents(spark, tmp_path):
    rng = random.Random(1)
    clean = {i: corpus.generate_prose(rng, 200) for i in range(40)}
    low_quality = {
        100 + i: corpus.generate_prose(rng, 200).replace(" ", "### ") for i in range(10)
    }
    low_quality |= {110: "short", 111: None}
    exact_duplicates = {200: clean[0], 201: clean[1] + "\n"}
    near_duplicates = {
        300 + i: corpus.replace_random_words(rng, clean[2], 2) for i in range(5)
    }
    texts = clean | low_quality | exact_duplicates | near_duplicates
    pieces_df = corpus_pipeline.run(
        spark,
        write_data_folder(tmp_path, [*texts.items(), (5, clean[5])], bad=low_quality),
    )
    packed_tokens = defaultdict(list)
    for doc_id, ids in collect_tuples(
        pieces_df.orderBy("start").select("doc_id", "ids")
    ):
        packed_tokens[doc_id] += np.frombuffer(ids, "<u4").tolist()
    retained_ids = clean.keys() - {1} | {201}
    assert packed_tokens == {
        doc_id: [*corpus.library_ids(WORD_TOKENIZER, texts[doc_id]), 2]
        for doc_id in retained_ids
    }


@pytest.mark.parametrize("rows", [corpus.odd_documents(), []], ids=["odd", "empty"])
def test_filter_stages_return_subset_of_input_rows(spark, tmp_path, rows):
    data_dir = write_data_folder(tmp_path, rows)
    documents_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        filtered_df = materialize(stage(spark, documents_df, data_dir))
        assert filtered_df.dtypes == documents_df.dtypes
        assert set(collect_tuples(filtered_df)) <= set(
            collect_tuples(documents_df)
        ) and filtered_df.isEmpty() == (not rows)
    assert pack_stage(spark, documents_df, data_dir).filter("start = 0").count() == len(
        rows
    )
