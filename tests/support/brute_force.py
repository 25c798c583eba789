"""Brute-force, in-memory reference implementations of the jobs, sharing no code with the library."""

import calendar
import csv
import io
import math
import re
import zipfile
import zlib
from collections import Counter, defaultdict
from dataclasses import dataclass
from datetime import date, datetime
from fractions import Fraction
from functools import cached_property

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support.builders import quarter

KEY_COLUMNS = ("CALLYMD", "CERT")
SECTIONS = ("cdi", "stru", "fts", "rat")
TYPES = ("bigint", "double", "string")
MISSING = ("", "NA", "N/A", "NULL", "NaN")
IDS = ("RSSDID", "RSSDHCD", "RSSDHCR")
AMOUNTS = ("ASSET", "DEPDOM", "EQ")


def parse_exact_number(cell):
    digits = (cell or "").replace(",", "").strip(" ")
    return (
        Fraction(digits)
        if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", digits, re.ASCII)
        else None
    )


def number(cell):
    return None if parse_exact_number(cell) is None else float(cell.replace(",", ""))


def whole(cell):
    value = parse_exact_number(cell)
    return (
        int(value)
        if value is not None and value.denominator == 1 and -(2**63) <= value < 2**63
        else None
    )


def values_match(left, right):
    if None not in (whole(left), whole(right)):
        return whole(left) == whole(right)
    return left == right or (number(left) is not None and number(left) == number(right))


def type_rank(cell):
    return (
        2
        if parse_exact_number(cell) is None
        else 1 if whole(cell) is None or re.search("[.eE]", cell) else 0
    )


def try_make_date(year, month, day):
    try:
        return date(int(year), int(month), int(day))
    except ValueError:
        return None


def parse_report_date(text):
    if match := re.fullmatch(r"(\d{4})(-?)(\d\d)\2(\d\d)", text or ""):
        return try_make_date(match[1], match[3], match[4])
    match = re.fullmatch(r"(\d\d?)/(\d\d?)/(\d{4})", text or "")
    return match and try_make_date(match[3], match[1], match[2])


def expand_two_digit_year(digits):
    return int(digits) + (1900 if int(digits) >= 69 else 2000)


def quarter_of(day, offset=0):
    return quarter(day.year, (day.month + 2) // 3 + offset)


def parse_period(text):
    text = (text or "").strip(" ")
    if match := re.fullmatch(r"(\d{4})[Qq]([1-4])", text):
        return try_make_date(match[1], int(match[2]) * 3 - 2, 1), quarter(
            int(match[1]), int(match[2])
        )
    if match := re.fullmatch(r"(?:(\d{4})-?|(\d\d))(\d\d)", text):
        start = try_make_date(match[1] or expand_two_digit_year(match[2]), match[3], 1)
        return start and (
            start,
            start.replace(day=calendar.monthrange(start.year, start.month)[1]),
        )
    day = None if "/" in text else parse_report_date(text)
    return day and (day, day)


def quarters(start_text, end_text):
    start = parse_period(start_text)
    end = parse_period(end_text)
    if not start or (end_text is not None and not end):
        return None
    if end_text is None:
        return [quarter_of(start[0])]
    quarter_ends = (
        quarter(year, n)
        for year in range(start[0].year, end[1].year + 1)
        for n in (1, 2, 3, 4)
    )
    return [day for day in quarter_ends if start[0] <= day <= end[1]]


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


@dataclass
class ArchiveMember:
    archive: str
    ordinal: int
    feed: int
    path: str
    size: int
    content: bytes
    delivered_at: datetime | None = None

    def __post_init__(self):
        path_match = re.fullmatch(
            r"rpt(\d\d)(0[1-9]|1[0-2])/([^/]*)", self.path.strip()
        )
        self.is_data = (
            bool(path_match)
            and "csv" in path_match[3].lower()
            and "merg" not in path_match[3].lower()
        )
        self.is_merger = (
            bool(path_match) and "csv" in path_match[3].lower() and not self.is_data
        )
        self.quarter = self.section = None
        if self.is_merger:
            self._parse()
        if self.is_data:
            self.quarter = quarter_of(
                date(expand_two_digit_year(path_match[1]), int(path_match[2]), 1)
            )
            self.closes_quarter = int(path_match[2]) % 3 == 0
            section_match = re.search(r"([a-z]+)\d+\.csv$", path_match[3].lower())
            self.section = section_match and section_match[1]
            self._parse()

    def _parse(self):
        try:
            self.text, self.encoding = (
                self.content.decode("utf-8").removeprefix("\ufeff"),
                "utf-8",
            )
        except UnicodeDecodeError:
            self.text, self.encoding = self.content.decode("latin-1"), "latin-1"
        self.header, *records = [
            record
            for record in csv.reader(io.StringIO(self.text, newline=""))
            if record
        ] or [[]]
        self.names = [name.upper() for name in self.header]
        self.variables = dict.fromkeys(
            name for name in self.names if name not in KEY_COLUMNS
        ).keys()
        self.has_keys = all(name in self.names for name in KEY_COLUMNS)
        self.header_ok = self.has_keys and len(set(self.names)) == len(self.names)
        self.rows = []
        for record in records:
            cells = dict(
                reversed(list(zip(self.names, record + [""] * len(self.names))))
            )
            non_null_cells = {
                name: cells[name]
                for name in self.variables
                if cells[name] not in MISSING
            }
            self.rows.append(
                (
                    (parse_report_date(cells.get("CALLYMD")), whole(cells.get("CERT"))),
                    non_null_cells,
                )
            )
        key_counts = Counter(key for key, _ in self.rows)
        self.keyed = {
            key: cells
            for key, cells in self.rows
            if None not in key and key_counts[key] == 1
        }


class Delivery:
    def __init__(self, members):
        self.members, first = members, members[0]
        self.feed = first.feed
        self.quarter = first.quarter
        self.archive = first.archive
        self.arrival = (first.delivered_at, first.archive)
        self.sound = all(
            member.header_ok
            and sum(day == self.quarter for day, _ in member.keyed) == len(member.rows)
            for member in members
        )
        self.owners = {
            name: member for member in reversed(members) for name in member.variables
        }
        self.reports = defaultdict(dict)
        for member in members:
            for key, cells in member.rows:
                self.reports[key].update(
                    {
                        name: cell
                        for name, cell in cells.items()
                        if self.owners[name] is member
                    }
                )

    def total(self, name):
        return sum(whole(cells.get(name)) or 0 for cells in self.reports.values())


class BruteForce:
    def __init__(self, data_dir):
        self.data_dir = data_dir

    def table(self, name):
        return pq.read_table(f"{self.data_dir}/{name}.parquet").to_pylist()

    @cached_property
    def entries(self):
        entries = []
        for row in sorted(
            self.table("report_archives"), key=lambda row: row["archive_path"]
        ):
            if zipfile.is_zipfile(io.BytesIO(row["zip_bytes"])):
                archive = zipfile.ZipFile(io.BytesIO(row["zip_bytes"]))
                for ordinal, info in enumerate(archive.infolist()):
                    try:
                        content = archive.read(info)
                    except (zipfile.BadZipFile, zlib.error, EOFError):
                        content = b""
                    key = (row["archive_path"], ordinal, row["feed_id"])
                    entries.append(
                        ArchiveMember(
                            *key,
                            info.filename,
                            info.file_size,
                            content,
                            row["delivered_at"],
                        )
                    )
        return entries

    @cached_property
    def members(self):
        return [entry for entry in self.entries if entry.is_data]

    @cached_property
    def deliveries(self):
        return [
            Delivery(members)
            for members in group_by(
                self.members, lambda m: (m.archive, m.quarter)
            ).values()
        ]

    @cached_property
    def by_quarter(self):
        return dict(
            group_by(
                self.deliveries, lambda delivery: (delivery.feed, delivery.quarter)
            )
        )

    @cached_property
    def exported(self):
        return [
            versions[0] for versions in self.by_quarter.values() if versions[0].sound
        ]

    @cached_property
    def sound_versions(self):
        return list(
            filter(
                None,
                (
                    [d for d in versions if d.sound]
                    for versions in self.by_quarter.values()
                ),
            )
        )

    @cached_property
    def files(self):
        """Map each (feed, quarter) to its file path and rows; rows is None if the file is unreadable."""
        files = {}
        for row in self.table("quarter_files"):
            try:
                table = pq.read_table(pa.BufferReader(row["file_bytes"]))
                rows = table.rename_columns(
                    [name.upper() for name in table.column_names]
                ).to_pylist()
            except pa.ArrowInvalid:
                rows = None
            file_quarter = quarter_of(
                datetime.strptime(row["file_path"][-9:], "%Y%m.pq")
            )
            files[row["feed_id"], file_quarter] = row["file_path"], rows
        return files

    def publish_panel(self):
        reports = [
            (day, cells)
            for delivery in self.exported
            for (day, _), cells in delivery.reports.items()
        ]
        row_counts = Counter(day for day, _ in reports)
        values = defaultdict(lambda: defaultdict(list))
        for day, cells in reports:
            for name, cell in cells.items():
                values[name][day].append(cell)
        for name, by_day in values.items():
            data_type = TYPES[
                max(type_rank(cell) for cells in by_day.values() for cell in cells)
            ]
            for day, cells in by_day.items():
                total = math.fsum(
                    len(cell) if data_type == "string" else abs(number(cell))
                    for cell in cells
                )
                yield day, name, data_type, row_counts[day], len(cells), total

    def merger_events(self):
        histories = defaultdict(list)
        for delivery in self.exported:
            for (day, cert), cells in delivery.reports.items():
                holder_ids = filter(
                    None, (whole(cells.get(name)) for name in reversed(IDS))
                )
                histories[delivery.feed, cert].append((day, next(holder_ids, None)))
        rows = (
            (e.feed, cert, cells)
            for e in self.entries
            if e.is_merger
            for (_, cert), cells in e.rows
        )
        event_counts = Counter(
            (feed, cert, parse_report_date(cells.get("EVENT_DATE")))
            for feed, cert, cells in rows
        )
        for (feed, cert, day), count in event_counts.items():
            if cert is not None and day:
                before = max(
                    (report for report in histories[feed, cert] if report[0] < day),
                    default=(None, None),
                )
                after = min(
                    (report for report in histories[feed, cert] if report[0] >= day),
                    default=(None, None),
                )
                yield feed, cert, day, count, before[0], after[0], before[1], after[1]

    def archive_manifest(self):
        for e in self.entries:
            kind = (
                "data"
                if e.is_data
                else "merger" if "merg" in e.path.lower() else "other"
            )
            yield e.archive, e.ordinal, e.feed, e.path, e.size, kind, e.quarter, e.section

    def member_columns(self):
        for delivery in self.deliveries:
            seen = set()
            for member in delivery.members:
                for position, (raw_name, name) in enumerate(
                    zip(member.header, member.names)
                ):
                    yield member.archive, member.ordinal, position, raw_name, name, name in KEY_COLUMNS, name not in seen
                    seen.add(name)

    def member_encodings(self):
        for m in self.members:
            yield m.archive, m.ordinal, m.path, m.encoding, len(m.rows), sum(
                ord(char) > 127 for char in m.text
            )

    def archive_cells(self):
        for member in self.members:
            for row_no, (key, cells) in enumerate(member.rows, 1):
                for name, cell in cells.items():
                    yield member.archive, member.ordinal, row_no, name, *key, cell, number(
                        cell
                    )

    def infer_variable_types(self):
        for name in {name for member in self.members for name in member.variables}:
            members = [member for member in self.members if name in member.variables]
            ranks_by_member = [
                [type_rank(cells[name]) for _, cells in member.rows if name in cells]
                for member in members
            ]
            max_ranks, non_null_count = [
                max(ranks) for ranks in ranks_by_member if ranks
            ], sum(map(len, ranks_by_member))
            null_count = sum(len(m.rows) for m in members) - non_null_count
            quarter_ends = [m.quarter for m in members]
            data_type = TYPES[max(max_ranks)] if max_ranks else None
            narrower_count = sum(rank < max(max_ranks) for rank in max_ranks)
            yield name, data_type, len(
                members
            ), non_null_count, null_count, narrower_count, min(quarter_ends), max(
                quarter_ends
            )

    def schema_drift(self):
        schemas = defaultdict(lambda: defaultdict(set))
        for member in (
            member
            for versions in self.by_quarter.values()
            for member in versions[0].members
        ):
            if member.section:
                schemas[member.feed, member.section][member.quarter] |= member.variables
        for section_key, history in schemas.items():
            for previous, current in zip(sorted(history), sorted(history)[1:]):
                for name in history[previous] ^ history[current]:
                    yield *section_key, current, name, previous, (
                        "added" if name in history[current] else "dropped"
                    )

    def check_member_headers(self):
        for m in self.members:
            problems = [
                ("repeated_name", name)
                for name, count in Counter(m.names).items()
                if count > 1
            ]
            problems += [
                ("no_key_name", name) for name in KEY_COLUMNS if name not in m.names
            ]
            problems += (
                [] if m.section in SECTIONS else [("unknown_section", m.section or "")]
            )
            yield from (
                (m.archive, m.ordinal, *problem, m.path) for problem in problems
            )

    def check_report_dates(self):
        for d in self.deliveries:
            report_dates = [
                key[0]
                for member in d.members
                if "CALLYMD" in member.names
                for key, _ in member.rows
            ]
            if mismatch_count := sum(day != d.quarter for day in report_dates):
                problem = "mixed_dates" if len(set(report_dates)) > 1 else "wrong_date"
                yield d.archive, d.quarter, len(report_dates), mismatch_count, len(
                    set(report_dates)
                ), problem

    def members_per_quarter(self):
        for d in self.deliveries:
            size = sum(m.size for m in d.members)
            paths = ",".join(m.path for m in d.members)
            yield d.feed, d.quarter, d.archive, d.arrival[0], len(
                d.members
            ), size, paths

    def check_deliveries(self):
        for row in self.table("report_archives"):
            if not zipfile.is_zipfile(io.BytesIO(row["zip_bytes"])):
                yield row["feed_id"], row["archive_path"], None, "unreadable_archive"
        for d in self.deliveries:
            keys = [
                (member.ordinal, *key) for member in d.members for key, _ in member.rows
            ]
            valid_keys = [key for key in keys if None not in key]
            faults = {
                "repeated_name": any(
                    len(set(member.names)) < len(member.names) for member in d.members
                ),
                "no_key_name": not all(member.has_keys for member in d.members),
                "bad_key": len(valid_keys) < len(keys),
                "repeated_key": len(set(valid_keys)) < len(valid_keys),
                "wrong_date": any(day not in (None, d.quarter) for _, day, _ in keys),
            }
            yield from (
                (d.feed, d.archive, d.quarter, fault)
                for fault, detected in faults.items()
                if detected
            )

    def shadowed_variable_conflicts(self):
        for delivery in self.exported:
            for member in delivery.members:
                for key, cells in member.rows:
                    for name, cell in cells.items():
                        if not values_match(
                            exported_value := delivery.reports[key].get(name), cell
                        ):
                            yield delivery.feed, *key, name, member.ordinal, exported_value, cell

    def reissue_differences(self):
        for base, *reissues in self.sound_versions:
            for reissue in reissues:
                for key in base.reports.keys() | reissue.reports.keys():
                    old = base.reports.get(key, {})
                    new = reissue.reports.get(key, {})
                    for name in old | new:
                        if not values_match(old.get(name), new.get(name)):
                            yield reissue.archive, *key, name, old.get(name), new.get(
                                name
                            )

    def export_panel(self):
        for d in self.exported:
            for key, cells in d.reports.items():
                yield d.feed, *key, cells.get("NAME"), *(
                    whole(cells.get(name)) for name in IDS + AMOUNTS
                ), len(cells)

    def replace_reissued_quarters(self):
        for versions in self.sound_versions:
            latest = max(versions, key=lambda delivery: delivery.arrival)
            for key, cells in latest.reports.items():
                yield latest.feed, *key, *(
                    whole(cells.get(name)) for name in AMOUNTS
                ), latest.archive, len(versions)

    def stream_archive_ingest(self):
        for versions in self.sound_versions:
            d = min(versions, key=lambda delivery: delivery.arrival)
            yield d.feed, d.quarter, d.archive, len(d.reports), d.total(
                "ASSET"
            ), d.total("DEPDOM")

    def archives_to_reports(self):
        panel = defaultdict(dict)
        for delivery in self.exported:
            for (day, cert), cells in delivery.reports.items():
                bank = panel[day][delivery.feed, cert] = {
                    name: whole(cells.get(name)) for name in IDS + AMOUNTS
                }
                bank["top"] = bank["RSSDHCR"] or bank["RSSDHCD"] or bank["RSSDID"]
        for day, banks in panel.items():
            firms = group_by(
                banks.values(),
                lambda bank: bank["RSSDID" if bank["RSSDHCR"] is None else "RSSDHCR"],
            )
            deposits = [
                sum(bank["DEPDOM"] or 0 for bank in firm) for firm in firms.values()
            ]
            hhi = (
                sum((100 * amount / sum(deposits)) ** 2 for amount in deposits)
                if sum(deposits)
                else 0.0
            )
            next_banks = panel.get(quarter_of(day, 1), {})
            changes = sum(
                not b["top"] or next_banks.get(key, {}).get("top") != b["top"]
                for key, b in banks.items()
            )
            assets = sum(bank["ASSET"] or 0 for bank in banks.values())
            after_cutoff = day > date(2011, 7, 21)
            yield day, len(banks), assets, len(firms), (
                hhi if after_cutoff else None
            ), changes * (day < max(panel))

    def export_section_tables(self):
        tables = defaultdict(list)
        for member in self.members:
            rows = [row for row in member.rows if None not in row[0]]
            table = tables[member.section, member.feed]
            if (
                member.section in SECTIONS
                and member.header_ok
                and not dict(rows).keys() & dict(table).keys()
            ):
                table += rows
        for table_key, rows in tables.items():
            for day, day_rows in group_by(rows, lambda row: row[0][0]).items():
                yield *table_key, day, len(day_rows), len(dict(day_rows)), sum(
                    len(cells) for _, cells in day_rows
                )

    def scan_quarter_files(self):
        def to_string(value):
            return (
                f"{value:.80f}"
                if isinstance(value, float)
                else None if value is None else str(value)
            )

        for path, rows in self.files.values():
            for row in rows or []:
                cert, *values = (
                    whole(to_string(row.get(name)))
                    for name in ("CERT", *IDS, *AMOUNTS, "LNLSNET")
                )
                yield path, row["CALLYMD"].date(), cert, row.get(
                    "NAME"
                ), *values, number(to_string(row.get("EQTANR")))

    def pending_quarters(self):
        for (feed, end), versions in self.by_quarter.items():
            path, rows = self.files.get((feed, end), (None, None))
            if rows is None:
                source_info = versions[0].archive, len(versions[0].members)
                yield feed, end, *source_info, len(versions), f"rpt_{end:%Y%m}.pq", (
                    "damaged" if path else "new"
                )

    def export_panel_resume(self):
        rows_by_path = group_by(self.scan_quarter_files(), lambda row: row[0])
        for file_key, (path, rows) in self.files.items():
            if rows is not None:
                yield *file_key, "kept", None, len(rows), sum(
                    row[7] or 0 for row in rows_by_path[path]
                )
        for feed, end, *_ in self.pending_quarters():
            d = self.by_quarter[feed, end][0]
            metrics = (len(d.reports), d.total("ASSET")) if d.sound else (0, 0)
            yield feed, end, "exported" if d.sound else "rejected", d.archive, *metrics

    @cached_property
    def loose_members(self):
        rows = sorted(self.table("wide_files"), key=lambda row: row["file_path"])
        paths = ("/".join(row["file_path"].split("/")[-2:]) for row in rows)
        return [
            ArchiveMember("", 0, row["feed_id"], path, 0, row["csv_text"].encode())
            for row, path in zip(rows, paths)
        ]

    def export_full_width(self):
        for d in map(
            Delivery,
            group_by(self.loose_members, lambda m: (m.feed, m.quarter)).values(),
        ):
            for key, cells in d.reports.items() if d.sound else ():
                total = math.fsum(number(cell) or 0 for cell in cells.values())
                yield d.feed, *key, whole(cells.get("ASSET")), len(cells), total

    def profile_wide_variables(self):
        columns = defaultdict(list)
        for member in self.loose_members:
            for name in member.variables:
                columns[member.quarter, name] += [
                    cells.get(name) for _, cells in member.rows
                ]
        for column_key, cells in columns.items():
            values = [value for value in map(number, cells) if value is not None]
            null_count = cells.count(None)
            stats = (
                (min(values), max(values), math.fsum(values) / len(values))
                if values
                else (None,) * 3
            )
            yield *column_key, len(cells), null_count, len(cells) - null_count - len(
                values
            ), values.count(0), *stats

    def contributors(self, feed, end, names):
        members = (
            member
            for delivery in self.by_quarter.get((feed, end), [])
            for member in delivery.members
        )
        return [
            member
            for member in members
            if member.closes_quarter and member.has_keys and member.variables & names
        ]

    def load(self, feed, end, names):
        members = self.contributors(feed, end, names)
        source_members = {
            name: member
            for member in reversed(members)
            for name in member.variables & names
        }
        for key in members[0].keyed if members else ():
            if all(key in member.keyed for member in members):
                yield key, {
                    name: member.keyed[key].get(name)
                    for name, member in source_members.items()
                }

    def load_quarter(self):
        for feed in {member.feed for member in self.members}:
            for key, cells in self.load(
                feed, quarter(1986, 4), {"NAME", "DEPDOM", "EQTANR"}
            ):
                yield feed, *key, cells.get("NAME"), whole(cells.get("DEPDOM")), number(
                    cells.get("EQTANR")
                )

    def load_range(self):
        for feed, end in self.by_quarter:
            for key, cells in (
                self.load(feed, end, {"NAME", *AMOUNTS})
                if 1984 <= end.year <= 1986
                else ()
            ):
                amounts = (whole(cells.get(name)) for name in ("DEPDOM", "ASSET", "EQ"))
                yield feed, end, *key, *amounts, cells.get("NAME")

    def request_quarters(self):
        for request in self.table("load_requests"):
            quarter_ends = quarters(request["start_text"], request["end_text"])
            yield from (
                (request["request_id"], end, f"rpt{end:%y%m}", "ok")
                for end in quarter_ends or []
            )
            if not quarter_ends:
                yield request["request_id"], None, None, (
                    "unreadable" if quarter_ends is None else "empty"
                )

    def asks(self):
        for request in self.table("load_requests"):
            names = {
                name.upper() for name in request["var_names"] or [] if name is not None
            }
            for end in quarters(request["start_text"], request["end_text"]) or []:
                yield request["request_id"], request["feed_id"], end, names

    def resolve_request_columns(self):
        for request_id, feed, end, names in self.asks():
            for member in self.contributors(feed, end, names):
                yield request_id, member.archive, member.ordinal, end, ",".join(
                    sorted(member.variables & names)
                )

    def serve_load_requests(self):
        for request_id, feed, end, names in self.asks():
            for key, cells in self.load(feed, end, names):
                yield from (
                    (request_id, end, *key, name, cell, number(cell))
                    for name, cell in cells.items()
                )

    def append_batches_strict(self):
        existing_keys = {
            (row["callymd"], row["cert"]) for row in self.table("fts_rows")
        }
        for batch_id, rows in sorted(
            group_by(self.table("fts_batches"), lambda row: row["batch_id"]).items()
        ):
            keys = [
                key
                for key in ((row["callymd"], row["cert"]) for row in rows)
                if None not in key
            ]
            overlap_count = len(existing_keys & set(keys))
            status = (
                "already_stored"
                if overlap_count == len(set(keys))
                else "refused" if overlap_count else "appended"
            )
            existing_keys.update(keys if status == "appended" else ())
            yield batch_id, status, len(set(keys)), overlap_count, (
                len(keys) if status == "appended" else 0
            )

    def ownership_networks(self):
        holders_by_cert = defaultdict(set)
        certs_by_holder = defaultdict(set)
        for row in self.table("call_reports"):
            top_holder = row["rssdhcr"] or row["rssdhcd"] or row["rssdid"]
            holders_by_cert[row["cert"]] |= {top_holder} - {None, 0}
            certs_by_holder[top_holder].add(row["cert"])
        unvisited = set(holders_by_cert)
        while unvisited:
            component, holders, frontier = set(), set(), {unvisited.pop()}
            while frontier:
                component |= frontier
                new_holders = (
                    set().union(*(holders_by_cert[cert] for cert in frontier)) - holders
                )
                holders |= new_holders
                frontier = (
                    set().union(
                        *(certs_by_holder[top_holder] for top_holder in new_holders)
                    )
                    - component
                )
            unvisited -= component
            component_id = min(component)
            yield from (
                (cert, component_id, len(component), len(holders)) for cert in component
            )
