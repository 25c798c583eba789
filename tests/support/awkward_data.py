"""Generate a small test dataset with realistic data quality issues. All data, including corruption, is synthetic."""

import csv
import io
import random
import zipfile
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support.builders import (
    arrow_table,
    timestamp_at_hour,
    parquet_bytes,
    quarter,
    zip_bytes,
)

LARGE_INT = 2**60 + 1
NAN = float("nan")
FEEDS = {3: "north", -7: "feed9", 2**40: "a b/c"}

NAMES = [
    None,
    "",
    " \t\n",
    "Crédit Nord",
    "CRÉDIT  NORD ",
    "Credit Nord",
    "credit\tnord",
    "Bank, N.A.",
    "銀行 𠮷",
]
INTEGERS = [
    "0",
    "7",
    "-12",
    "+5",
    "007",
    "1,234",
    " 1,2,3 ",
    "9007199254740993",
    "-9223372036854775808",
]
FRACTIONS = [
    "12.0",
    "12.50",
    ".5",
    "5.",
    "1e3",
    "1.5E+1",
    "120e-1",
    "125e-2",
    "-0.0",
    "1,234.00",
    "0e99",
]
TEXTS = [
    *("n.a.", " NA", "nan", "Infinity", "0x1F", "1d", "1 2", "12\n"),
    *("--1", ".", ",", " ", 'say "hi"', "a\r\nb", "é", "٣"),
]
MISSING = ["", "NA", "N/A", "NULL", "NaN"]
VARIABLES = {
    "NAME": ["007", "12.0", "Bank, N.A.", " Crédit\nNord ", 'The "First"'],
    "RSSDID": ["0", "11", "12", "13.0", str(LARGE_INT)],
    "RSSDHCD": ["0", "21", "22.0", "2.25"],
    "RSSDHCR": ["0", "31", "32", "5000000000"],
    "ASSET": INTEGERS[:7] + FRACTIONS + TEXTS[:3],
    "DEPDOM": INTEGERS[:7],
    "EQ": INTEGERS
    + FRACTIONS
    + TEXTS
    + ["9223372036854775808", "1.0000000000000000001"],
    "EQTANR": FRACTIONS + INTEGERS[:5],
    "SPARE": [""],
    "ODD.NAME `X`": INTEGERS[:4],
    "FEED_ID": ["1", "2"],
    "": ["x"],
    " ASSET": ["1"],
    "ÄRGER": ["1.5"],
}
LAYOUTS = {
    "STRU": ["NAME", "RSSDID", "RSSDHCD", "RSSDHCR", "FEED_ID"],
    "fts": ["ASSET", "DEPDOM", "EQ", "ODD.NAME `X`"],
    "CDI": ["ASSET", "SPARE", "", " ASSET", "EQ"],
    "Rat": ["EQTANR", "ÄRGER", "DEPDOM"],
}
PERIODS = [
    *(
        "1986Q4",
        "1986q1",
        " 1986Q3 ",
        "1986-12",
        "198606",
        "8609",
        "1986-08-15",
        "19861230",
        "1986-12-31",
        "1987-01",
    ),
    *("1112", "2011Q3", "2012Q1", "6812", "6901", "0400Q1"),
    *(
        "1986Q5",
        "1986-13",
        "1986-02-30",
        "8600",
        "",
        "latest",
        "1986-6",
        "1986Q4\n",
        "00000331",
        None,
    ),
]


def write_folder(output_dir: Path, seed: int = 1) -> None:
    """Write all input tables to `output_dir` as Parquet files."""
    rng = random.Random(seed)
    tables = {
        "call_reports": _panel(rng),
        "report_filings": _generate_filings(rng),
        **{
            f"{section}_rows": _generate_section_rows(rng, 70, 18)
            for section in ("stru", "fts", "cdi", "rat")
        },
        "fts_batches": _generate_batches(rng),
        "report_archives": _archives(rng),
        "wide_files": _generate_extracted_members(rng),
        "quarter_files": _generate_quarter_files(rng),
        "load_requests": _generate_requests(rng),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        pq.write_table(
            arrow_table(name, rows), output_dir / f"{name}.parquet", row_group_size=50
        )


def _random_report_values(rng: random.Random) -> dict:
    amounts = [
        None,
        0,
        -40,
        40,
        100,
        100,
        99_999,
        100_000,
        1_000_000,
        2**41,
        rng.randrange(1, 10**6),
    ]
    return {
        "name": rng.choice(NAMES),
        "stalp": rng.choice([None, "AA", "aa", "BB"]),
        **{
            name: rng.choice(amounts)
            for name in ("asset", "depdom", "eq", "lnlsnet", "netincq", "numemp")
        },
        **{
            name: rng.choice(
                [None, NAN, 2.0, 0.0, -0.0, -3.5, 8.25, rng.uniform(0, 20)]
            )
            for name in ("eqtanr", "roa")
        },
    }


def _ids(rng: random.Random, base_id: int) -> dict:
    return {
        "rssdid": rng.choice([base_id] * 6 + [None, 0, base_id + 1]),
        "rssdhcd": rng.choice(
            [None, 0, base_id, base_id + 1, base_id + 1, base_id + 1, base_id - 1]
        ),
        "rssdhcr": rng.choice(
            [None] * 5 + [0, 0, LARGE_INT, -4, base_id + 2, 1000 + rng.randrange(40)]
        ),
    }


def _panel(rng: random.Random) -> list[dict]:
    rows = []
    for index, cert in enumerate([0, -3, LARGE_INT, LARGE_INT + 1, *range(100, 140)]):
        first_quarter = rng.choice([1, 1, rng.randrange(1, 16)])
        ids = _ids(rng, 100 + index)
        for quarter_num in range(
            first_quarter, rng.choice([19, 19, rng.randrange(first_quarter + 1, 19)])
        ):
            ids = _ids(rng, 100 + index) if rng.random() < 0.15 else ids
            if quarter_num != 6 and rng.random() > 0.1:
                row = {
                    "callymd": quarter(2009, quarter_num),
                    "cert": cert,
                    **_random_report_values(rng),
                    **({} if cert == 139 else ids),
                }
                rows.append(
                    row
                    | {
                        13: {"depdom": None},
                        14: {"depdom": 0, "eq": None, "eqtanr": NAN},
                    }.get(quarter_num, {})
                )
    return rows


def _generate_filings(rng: random.Random) -> list[dict]:
    report_dates = [
        None,
        date(2013, 5, 31),
        date(2013, 6, 29),
        *(quarter(2009, n) for n in (6, 10, 16, 19, 20, 21, 23)),
    ]
    rows = [
        {
            "filing_id": filing_id,
            "received_at": timestamp_at_hour(rng.randrange(12) * 7)
            - timedelta(days=rng.choice([0, 2620, 2530, 18_700])),
            "callymd": rng.choice(report_dates),
            "cert": rng.choice([None, LARGE_INT, 7, *range(100, 110)]),
            **_ids(rng, 100),
            **_random_report_values(rng),
        }
        for filing_id in rng.sample(range(-50, 1000), 220)
    ]
    return rows + rng.sample(rows, 40)


def _generate_section_rows(
    rng: random.Random, num_rows: int, num_banks: int
) -> list[dict]:
    report_dates = [
        None,
        date(2020, 2, 29),
        *(quarter(2020, rng.randrange(1, 5)) for _ in range(6)),
    ]
    rows = [
        {
            "callymd": rng.choice(report_dates),
            "cert": rng.choice([None, LARGE_INT, *range(num_banks)]),
            **_ids(rng, 5),
            **_random_report_values(rng),
        }
        for _ in range(num_rows)
    ]
    return [
        row | {"loaded_at": timestamp_at_hour(rng.randrange(99))}
        for row in rows + rng.sample(rows, num_rows // 6)
    ]


def _generate_batches(rng: random.Random) -> list[dict]:
    random_rows = [
        row | {"batch_id": rng.randrange(-5, 45)}
        for row in _generate_section_rows(rng, 90, 30)
    ]
    redelivered_rows = [
        row | {"batch_id": row["batch_id"] + 50}
        for row in random_rows
        if row["batch_id"] < 10
    ]
    overlapping_rows = [
        {
            "batch_id": 100 + index,
            "callymd": quarter(2021, 1),
            "cert": index + offset,
            "loaded_at": timestamp_at_hour(1),
        }
        for index in range(15)
        for offset in (0, 1, 1)
    ]
    return [
        *random_rows,
        *redelivered_rows,
        *overlapping_rows,
        {"batch_id": LARGE_INT, "loaded_at": timestamp_at_hour(0)},
    ]


def _generate_member_csv(
    rng: random.Random, quarter_end: date, layout: list[str], fault_rate: float
) -> str:
    columns = ["CALLYMD", "CERT", *(name for name in layout if rng.random() < 0.85)]
    fault = (
        rng.choice(["name", "key name", "key", "repeat", "date", "dates"])
        if rng.random() < fault_rate
        else None
    )
    columns += [rng.choice(columns)] if fault == "name" else []
    if fault == "key name":
        columns.remove(rng.choice(columns[:2]))
    rng.shuffle(columns)
    certs = rng.sample([1, 2, 3, 4, 1000, LARGE_INT], rng.choice([0, 4, 5, 5, 6, 6]))
    records = [[rng.choice([name, name.lower()]) for name in columns]]
    for index, cert in enumerate(certs + certs[:1] * (fault == "repeat")):
        report_date = quarter_end - timedelta(
            days=fault == "date" or (fault == "dates" and index == 1)
        )
        key_values = {
            "CALLYMD": [
                report_date.isoformat(),
                f"{report_date:%Y%m%d}",
                f"{report_date.month}/{report_date.day}/{report_date.year}",
                f"{report_date:%m/%d/%Y}",
            ],
            "CERT": [str(cert), f"{cert:,}", f" {cert}.0"],
        }
        if fault == "key" and index == 2:
            key_values[rng.choice(list(key_values))] = [
                "",
                "NA",
                "1986-02-30",
                "1.5",
                f" {report_date}",
            ]
        record = [
            rng.choice(
                key_values.get(name)
                or (MISSING if rng.random() < 0.2 else VARIABLES[name])
            )
            for name in columns
        ]
        drop_last_field = columns[-1] not in key_values and rng.random() < 0.2
        records += [
            (
                record[:-1]
                if drop_last_field
                else record + ["surplus"] * (rng.random() < 0.1)
            )
        ] + [[]] * (rng.random() < 0.1)
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    csv.writer(
        buffer, lineterminator=rng.choice(["\n", "\r\n"]), quoting=quoting
    ).writerows(records)
    return rng.choice(["", "", "\n"]) + buffer.getvalue()


def _generate_delivery(
    rng: random.Random, quarter_end: date, fault_rate: float
) -> list[tuple[str, str]]:
    members = []
    for section in rng.sample(list(LAYOUTS), rng.choice([3, 4, 4])):
        yymm = f"{quarter_end:%y}{quarter_end.month - (rng.random() < 0.1):02d}"
        standard_name = f"{section}{yymm}.csv"
        name = rng.choice(
            [standard_name] * 8
            + [f"x_{section}1.CSV", f"{standard_name}.bak", "XYZ1.csv"]
        )
        members.append(
            (
                f"rpt{yymm}/{name}",
                _generate_member_csv(rng, quarter_end, LAYOUTS[section], fault_rate),
            )
        )
    return members


MERGERS_CSV = b"cert,Event_Date\n1,never\n,1986-06-30\n2\n" + b"".join(
    b"%d,%s\n" % (cert, day)
    for cert in range(1, 7)
    for day in (b"1986-06-30", b"19860630", b"7/1/1986", b"2030-01-01")
)


def _archives(rng: random.Random) -> list[dict]:
    quarter_ends = [quarter(1986, n) for n in range(1, 6)] + [
        quarter(2011, n) for n in (3, 4, 5)
    ]
    extra_paths = [
        "rpt8612/",
        "rpt8612/notes.txt",
        "rpt8612/MERG8612.csv",
        "merged/x.csv",
        "rpt8613/FTS1.csv",
        "FTS1.csv",
    ]
    rows = []
    for feed_id, feed_dir in FEEDS.items():
        for name in ("rpt1", "rpt1-pre", "rpt1_rev", "rpt2", "rptZ"):
            members = [
                (path, MERGERS_CSV)
                for path in rng.sample([*extra_paths, "rpt8612/old/FTS8612.csv"], 3)
            ]
            for quarter_end in rng.sample(quarter_ends, 3):
                for path, text in _generate_delivery(rng, quarter_end, 0.08):
                    encoding = rng.choice(
                        ["utf-8", "utf-8-sig", "utf-8" if "٣" in text else "latin-1"]
                    )
                    members.append(
                        (rng.choice([path] * 9 + [f" {path} "]), text.encode(encoding))
                    )
            if name == "rptZ":
                members += [
                    ("rpt0003/FTS0003.csv", b"CERT,CALLYMD,ROT\n"),
                    ("rpt6806/FTS1.csv", b""),
                    members[-1],
                ]
            rng.shuffle(members)
            compression_methods = [
                zipfile.ZIP_DEFLATED,
                zipfile.ZIP_BZIP2,
                zipfile.ZIP_LZMA,
            ]
            content = zip_bytes(
                members,
                (
                    zipfile.ZIP_STORED
                    if name == "rptZ"
                    else rng.choice(compression_methods)
                ),
            )
            delivered_at = timestamp_at_hour(rng.randrange(2)) + timedelta(
                microseconds=rng.randrange(2)
            )
            archive = {
                "archive_path": f"{feed_dir}/{name}.zip",
                "feed_id": feed_id,
                "delivered_at": delivered_at,
            }
            rows.append(
                archive | {"zip_bytes": content.replace(b"CALLYMD,ROT", b"CALLYMD,TOR")}
            )
        rows.append(
            archive
            | {
                "archive_path": f"{feed_dir}/rpt0.zip",
                "zip_bytes": content[: rng.choice([0, 300])],
            }
        )
    return rows


def _generate_extracted_members(rng: random.Random) -> list[dict]:
    return [
        {"file_path": f"{feed_dir}/{path}", "feed_id": feed_id, "csv_text": text}
        for feed_id, feed_dir in FEEDS.items()
        for quarter_num in (1, 2, 3)
        for path, text in dict(
            _generate_delivery(rng, quarter(2020, quarter_num), 0.1)
        ).items()
    ]


def _generate_quarter_files(rng: random.Random) -> list[dict]:
    column_variants = [
        [1, None, 0, 2**40],
        [12.0, 12.5, NAN, 1e30],
        ["1,234", "n.a.", "7.0", None],
        [None] * 4,
    ]
    rows = []
    for feed_id, feed_dir in FEEDS.items():
        for quarter_end in rng.sample(
            [quarter(1986, n) for n in range(-1, 6)] + [quarter(1969, 2)], 5
        ):
            timestamps = pa.array(
                [datetime(quarter_end.year, quarter_end.month, quarter_end.day)] * 4,
                pa.timestamp(rng.choice(["us", "ns"])),
            )
            columns = [
                ("CALLYMD", timestamps),
                ("CERT", [1, 1, None, LARGE_INT]),
                ("NAME", NAMES[:4]),
            ]
            columns += [
                (name, rng.choice(column_variants))
                for name in ("RSSDID", "ASSET", "EQ", "EQTANR")
                if rng.random() < 0.8
            ]
            rng.shuffle(columns)
            content = parquet_bytes(
                {rng.choice([name, name.lower()]): v for name, v in columns},
                row_group_size=3,
            )
            content = content[: rng.choice([None, None, None, 0, -9])]
            rows.append(
                {
                    "file_path": f"{feed_dir}/pq/rpt_{quarter_end:%Y%m}.pq",
                    "feed_id": feed_id,
                    "file_bytes": content,
                }
            )
    return rows


def _generate_requests(rng: random.Random) -> list[dict]:
    var_names = [
        *VARIABLES,
        "asset",
        "ärger",
        "depdom",
        "CERT",
        "callymd",
        "NOSUCH",
        None,
    ]
    return [
        {
            "request_id": request_id,
            "feed_id": rng.choice([*FEEDS, *FEEDS, 99]),
            "start_text": rng.choice(PERIODS),
            "end_text": rng.choice([None, rng.choice(PERIODS)]),
            "var_names": rng.choice(
                [
                    None,
                    [],
                    *(rng.choices(var_names, k=size) for size in (1, 1, 2, 2, 3, 5)),
                ]
            ),
        }
        for request_id in range(200)
    ]
