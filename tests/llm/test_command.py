import pyarrow.parquet as pq

from campaignlake.llm.__main__ import main


def test_cli_writes_query_result(spark, data_dir, tmp_path):
    main(
        [
            "page_main_texts",
            "--inputs",
            str(data_dir / "sf0.001"),
            "--output",
            str(tmp_path / "out"),
        ],
        spark,
    )
    assert (
        pq.read_table(tmp_path / "out").num_rows
        == pq.read_metadata(data_dir / "sf0.001" / "pages.parquet").num_rows
    )
