"""End-to-end CLI tests, from a directory of archives to the reports."""

import pyarrow.parquet as pq
import pytest

from quarterbook.cli import main
from tests.support.builders import (
    arrow_table,
    timestamp_at_hour,
    parquet_bytes,
    write_file,
    quarter,
    section,
    zip_bytes,
)

Q1, Q2 = quarter(2020, 1), quarter(2020, 2)


@pytest.fixture
def run(spark, tmp_path_factory):
    def run_cli(*args) -> list[dict]:
        output_path = tmp_path_factory.mktemp("result") / "rows"
        assert (
            main(
                [*map(str, args), "--prefix", "call", "--save", str(output_path)], spark
            )
            == 0
        )
        return pq.read_table(output_path).to_pylist()

    return run_cli


@pytest.fixture
def archives(tmp_path):
    members = {
        "call2003/FTS1.csv": section(
            Q1, "RSSDID,DEPDOM,MINOR", {1: "11,30,x", 2: "12,10,"}
        ),
        "call2006/FTS1.csv": section(
            Q2, "RSSDID,RSSDHCR,DEPDOM", {1: "11,,30", 2: "12,11,10"}
        ),
        "call2009/FTS1.csv": section(Q2, "DEPDOM", {1: "1"}),
    }
    return write_file(tmp_path, "in/call2020.zip", zip_bytes(members)).parent


def test_export_then_analyse(run, archives, tmp_path, capsys):
    assert len(run("export", archives, tmp_path / "out")) == 2
    assert "wrong_date" in capsys.readouterr().out
    assert [row["bhc_count"] for row in run("summary", tmp_path / "out")] == [2, 1]
    assert run("hhi", tmp_path / "out", "--cutoff", Q1) == [
        {"callymd": Q2, "hhi": 10_000}
    ]
    assert [
        row["cert"] for row in run("changes", tmp_path / "out", tmp_path / "list")
    ] == [2]


@pytest.mark.parametrize("command", ["reissue", "watch", "reports", "sections"])
def test_jobs_accept_input_and_output_directories(run, archives, tmp_path, command):
    assert len(run(command, archives, tmp_path / "out")) == 2


def test_archive_inspection_commands(run, archives):
    assert len(run("manifest", archives)) == 3
    assert [row["fault"] for row in run("check", archives)] == ["wrong_date"]
    assert sorted(
        row["depdom"]
        for row in run("load", archives, "2020Q1", "--variables", "depdom")
    ) == [10, 30]


def test_accepts_quarter_files_and_parquet_tables_as_panel_input(
    run, tmp_path, awkward_dir
):
    write_file(
        tmp_path,
        "old/pq/call_202003.pq",
        parquet_bytes({"CALLYMD": [Q1], "CERT": [1], "ASSET": [4.0]}),
    )
    assert [row["asset"] for row in run("scan", tmp_path / "old")] == [4.0]
    assert [row["asset_sum"] for row in run("summary", tmp_path / "old")] == [4]
    panel_path = f"{awkward_dir}/call_reports.parquet"
    assert run("summary", panel_path) == run("query", "industry_summary", awkward_dir)
    filing = {
        "filing_id": 1,
        "received_at": timestamp_at_hour(0),
        "callymd": Q1,
        "cert": 1,
    }
    pq.write_table(
        arrow_table("report_filings", [filing]), tmp_path / "filings.parquet"
    )
    assert {"outcome": "inserted", "count": 1} in run(
        "merge", panel_path, tmp_path / "filings.parquet", tmp_path / "merged"
    )
    assert run("summary", tmp_path / "merged")[-1]["callymd"] == Q1


def test_summary_and_changes_ignore_duplicate_rows(run, tmp_path):
    for quarter_end, certs in ((Q1, [1, 1, 2]), (Q2, [1, 2])):
        columns = {
            "CALLYMD": [quarter_end] * len(certs),
            "CERT": certs,
            "RSSDID": certs,
        }
        write_file(
            tmp_path, f"old/pq/call_{quarter_end:%Y%m}.pq", parquet_bytes(columns)
        )
    assert [row["count"] for row in run("summary", tmp_path / "old")] == [2, 2]
    assert run("changes", tmp_path / "old", tmp_path / "list") == []


def test_merged_filings_extend_bank_history_and_are_published(run, archives, tmp_path):
    filings = [
        {"filing_id": cert, "callymd": quarter(2020, 3), "cert": cert, "rssdhcr": 11}
        for cert in (1, 2, 3)
    ]
    pq.write_table(arrow_table("report_filings", filings), tmp_path / "filings.parquet")
    run("export", archives, tmp_path / "out")
    run("merge", tmp_path / "out", tmp_path / "filings.parquet", tmp_path / "merged")
    changes = run("changes", tmp_path / "merged", tmp_path / "list")
    assert [(row["callymd"], row["cert"]) for row in changes] == [(Q1, 2)]
    run("publish", tmp_path / "merged", tmp_path / "public")
    published = pq.read_table(tmp_path / "public" / "current").to_pydict()
    assert published["feed_id"] == [0] * 7 and "x" in published["minor"]


def test_extracts_events_from_merger_files(run, archives, tmp_path, capsys):
    write_file(
        archives,
        "call2020m.zip",
        zip_bytes({"call2006/MERG1.csv": "CERT,EVENT_DATE\n2,5/1/2020\n2,soon\n"}),
    )
    (event,) = run("mergers", archives, tmp_path / "out")
    assert (
        list(event.values())[3:] == [1, Q1, Q2, 12, 11]
        and "bad_event_date" in capsys.readouterr().out
    )
    assert pq.read_table(tmp_path / "out" / "merger_events").to_pylist() == [event]


def test_errors_print_message_and_return_nonzero_exit_code(spark, archives, capsys):
    assert main(["check", str(archives), "--prefix", "call", "--strict"], spark) == 1
    assert "1 faults in deliveries" in capsys.readouterr().err
