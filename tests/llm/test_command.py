import pyarrow.parquet as pq

from quarterbook.llm.__main__ import main
from tests.llm import corpus


def test_runs_query_by_name_and_saves_result(spark, tmp_path):
    data_dir = corpus.write_documents(tmp_path, [(1, "Hello world")])
    main(["token_counts", data_dir, "--save", str(tmp_path / "counts")], spark)
    assert pq.read_table(tmp_path / "counts").to_pylist() == [
        {"doc_id": 1, "n_bytes": 11, "n_tokens": 2, "over_limit": False}
    ]
