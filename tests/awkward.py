"""Synthetic tables dense with edge cases: nulls, duplicates, ties, unusual strings and deliberately corrupt files.

Values are drawn from short lists, so keys collide often. Dates span two year boundaries, the first at
the end of a leap year, to cover week 53 and the differences between the two week numbering schemes.
"""

import csv
import datetime
import io
from random import Random

from spendlens.sources.workbooks import PLAN_COLUMNS, SEARCH_SHEETS
from tests.inputs import day, records
from tests.workbook_files import make_workbook

ADVERTISERS = [1, 1, 1, 2, 3, 4, -5, 99]
NAMES = [
    *(
        f"AAAAA{n}_BR_001_{kind}_SUP_Broad_Sale_A18_300x250_Tag"
        for n, kind in enumerate(["Video", "", "Display"])
    ),
    *[
        "AAAAA1_renamed",
        "aaaaa1_renamed",
        " AAAAA1_renamed",
        "BBBBB1",
        'BBBBB2_"big", one',
        "CC",
        "",
        "  ",
    ],
    *[
        "(not set)",
        "冬の市😀😀1_a_b_c_d_e_f_g_h_i",
        "冬の市😀😀2_a",
        "冬の市ｚｚ2_a",
        "DDDDD1_a_b_c_d_e_f_g_h_i_j",
        None,
    ],
]
UNPLANNED_NAMES = [
    "AAAA1_renamed",
    "XAAAAA1_renamed ",
    "AABAA1_renamex",
    "BBBB1",
    "冬の市😀2_a",
    "ZZZZZ9_other",
]
SUPPLIERS = [
    *["ALPHA", "ALPHA", "Alpha ", "ALPHAS", "ALPAS", 'BETA, "INC"', " pad "],
    *["MÉDIA", "MEDIA", "😀", "ｚ", "", None],
]
METHODS = [
    "CPMV",
    "CPMV",
    "CPMV",
    "Flat",
    "Flat",
    "Free",
    "CPM",
    "CPCV",
    "CPA",
    "CPC",
    "cpmv",
    "Flat ",
    None,
]
SITES = ["north", "North", "south, east", "", None]
CAMPAIGNS = [
    "brand exact",
    "brand wide",
    "Brand exact",
    "stores near",
    " stores near",
    "sale 冬",
    "retired",
    "",
    None,
]
TACTICS = ["Brand", "Brand", "brand", "Stores", "Generic", None]
INVALID_DATES = [
    "",
    "TBD",
    "2/30/2017",
    "13/1/2017",
    "2017-02-29",
    "1/2/017",
    "10/1/2017\t",
    "2017101",
    "١/١/٢٠١٧",
    None,
]

_DATE_RANGES = [
    (day("2016-12-22"), 18),
    (day("2017-10-20"), 50),
    (day("2017-10-20"), 25),
    (day("2017-12-24"), 16),
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    generator = _EdgeCaseGenerator(seed)
    return {
        "advertisers": records(
            "advertiser_id advertiser_name report_kind local_account",
            (1, "a/b", "budgeted", "Local"),
            (2, "a/b", "display", "local"),
            (3, "Café", "video", None),
            (4, None, "package", "Local"),
            (-5, "", "Display", ""),
            (6, "No data", "display", "Local"),
            (7, "No kind", None, None),
        ),
        "plan_lines": [generator.plan_line(index) for index in range(220)],
        "ad_server_daily": generator.with_repeats(generator.served_row, 6000),
        "verification_daily": generator.with_repeats(generator.verified_row, 3000),
        "search_a_daily": generator.with_repeats(
            lambda: generator.search_row("impressions", "cost", "account"), 1500
        ),
        "search_b_daily": generator.with_repeats(
            lambda: generator.search_row("impr", "spend"), 600
        ),
        "campaign_tactics": generator.with_repeats(generator.mapping, 45),
        "report_files": generator.landed_files(generator.report_body, 90),
        "verification_files": generator.landed_files(generator.verification_body, 40),
        "plan_workbooks": generator.landed_files(generator.plan_body, 36),
        "search_workbooks": generator.landed_files(generator.search_body, 20),
    }


def _format_csv_line(fields: list) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(fields)
    return buffer.getvalue()


class _EdgeCaseGenerator(Random):
    def rarely(self, edge_values: list, default, probability: float = 0.12):
        return self.choice(edge_values) if self.random() < probability else default

    def day(self) -> datetime.date:
        start, num_days = self.choice(_DATE_RANGES)
        return start + datetime.timedelta(self.randrange(num_days))

    def landing(self, report_date: datetime.date) -> datetime.datetime:
        landing_date = report_date + datetime.timedelta(
            self.choice([-1, 1, 1, 1, 3, 4, 7, 8])
        )
        return datetime.datetime.combine(
            landing_date,
            self.choice([datetime.time.min, datetime.time(6), datetime.time.max]),
        )

    def count(self, scale: int) -> int | None:
        return self.rarely([None, 0, 0, -scale, scale * 40], self.randint(1, scale))

    def money(self) -> float | None:
        return self.rarely(
            [None, 0.0, -12.5, 5.0, 5.0], round(self.uniform(0.01, 60), 2), 0.25
        )

    def month_first(self, date: datetime.date) -> str | None:
        formatted = self.choice(
            [
                f"{date.month}/{date.day}/{date:%y}",
                f"{date:%m-%d-%Y}",
                f" {date:%m/%d/%Y} ",
            ]
        )
        return self.rarely(
            [*INVALID_DATES, date.isoformat(), f"{date:%Y%m%d}"], formatted
        )

    def year_first(self, date: datetime.date) -> str | None:
        formatted = self.choice(
            [
                f"{date.year}/{date.month}/{date.day}",
                date.isoformat(),
                f" {date:%Y%m%d}",
            ]
        )
        return self.rarely([*INVALID_DATES, f"{date:%m/%d/%Y}"], formatted, 0.08)

    def with_repeats(self, make_row, count: int) -> list[dict]:
        rows = [make_row() for _ in range(count)]
        rows += self.choices(rows[: count // 20], k=count // 8)
        self.shuffle(rows)
        return rows

    def plan_line(self, index: int) -> dict:
        name = self.choice(NAMES)
        start = self.day()
        supplier = self.choice(SUPPLIERS)
        # One supplier uses only cost methods that every report supports, so some null-propagating sums are non-null.
        cost_methods = ["CPMV", "Flat", "Free"] if supplier == "ALPHA" else METHODS
        return {
            "line_id": index * 7919 % 1009,
            "advertiser_id": self.choice([*ADVERTISERS, 6]),
            "source_file": self.choice(["a.xlsx", "A.xlsx"]),
            "sheet": self.choice(["2h", "2h", "q4", "Q4"]),
            "sheet_no": self.choice([1, 1, 2]),
            "row_ord": index * 300 - 5000,
            "line_name": self.rarely([f"EEEE{index}"], name, 0.05),
            "placement_number": self.rarely(
                [None, "AAAAA1", "AAAAA1 "], name and name[:6]
            ),
            "supplier": supplier,
            "cost_method": self.choice(cost_methods),
            "rate": self.money(),
            "planned_cost": self.money(),
            "flight_start": self.year_first(start),
            "flight_end": self.year_first(
                start + datetime.timedelta(self.choice([-9, 0, 3, 19, 19, 40, 364]))
            ),
            "campaign_start": self.year_first(
                start - datetime.timedelta(self.choice([-1, 0, 30]))
            ),
            "campaign_end": self.year_first(
                start + datetime.timedelta(self.choice([3, 40]))
            ),
            "month_cost": self.rarely([self.money()], None, 0.3),
        }

    def served_row(self) -> dict:
        report_date = self.day()
        placement = self.choice([*NAMES, *UNPLANNED_NAMES, *[NAMES[0]] * 8])
        return {
            "advertiser_id": self.choice(ADVERTISERS),
            "report_date": self.rarely([None], report_date, 0.02),
            "site": self.choice(SITES),
            "package": self.rarely([*NAMES, "PACK01", None, None], placement, 0.015),
            "placement": placement,
            "impressions": self.count(900),
            "clicks": self.count(9),
            "video_completions": self.count(50),
            "landed_at": self.landing(report_date),
        }

    def verified_row(self) -> dict:
        report_date = self.day() + datetime.timedelta(self.choice([0, 0, 9]))
        return {
            "advertiser_id": self.choice(ADVERTISERS),
            "date_text": self.month_first(report_date),
            "campaign": self.choice(["winter", None]),
            "media_property": self.choice(SITES),
            "placement": self.choice([*NAMES, "VVVVV1_only verified"]),
            "billable_impressions": self.count(900),
            "landed_at": self.landing(report_date),
        }

    def search_row(
        self, impressions_col: str, cost_col: str, *account_cols: str
    ) -> dict:
        report_date = self.day()
        return {
            "advertiser_id": self.choice(ADVERTISERS),
            "report_date": self.rarely([None], report_date, 0.03),
            "campaign": self.choice([name for name in CAMPAIGNS if name != "retired"]),
            impressions_col: self.count(90),
            "clicks": self.count(9),
            cost_col: self.money(),
            "landed_at": self.landing(report_date),
        } | dict.fromkeys(
            account_cols, self.choice(["Local", "Local ", "Main", "", None])
        )

    def mapping(self) -> dict:
        campaign = self.choice(CAMPAIGNS)
        tactic = self.choice(TACTICS)
        return {
            "advertiser_id": self.choice(ADVERTISERS),
            "campaign": campaign,
            "tactic": tactic,
        }

    def landed_files(self, make_body, count: int) -> list[dict]:
        files = []
        for file_id in self.sample(range(1000), count):
            body = make_body()
            file = {
                "advertiser_id": self.choice([1, 1, 2, -5]),
                "file_name": self.choice(["first", "second", "First"]),
                "body": self.rarely([None, body[:0], body[: len(body) * 2 // 3]], body),
            }
            landed_at = datetime.datetime(
                2017, self.choice([9, 10, 10, 11]), self.choice([1, 30]), 6
            )
            files.append(
                self.rarely(files or [file], file)
                | {"file_id": file_id, "landed_at": landed_at}
            )
        return files

    def jumbled(self, headers: list[str]) -> list[str]:
        """Shuffle the headers, occasionally dropping, duplicating or adding one."""
        extra_headers = self.rarely(
            [["Notes"], [self.choice(headers)], [headers[0] + " "]], [], 0.4
        )
        return self.sample(
            headers + extra_headers,
            len(headers + extra_headers) - self.rarely([1], 0, 0.2),
        )

    def as_text_file(self, lines: list[str]) -> str:
        line_ending = self.choice(["\n", "\r\n"])
        return (
            self.choice(["", "\N{BYTE ORDER MARK}"])
            + line_ending.join(lines)
            + self.choice(["", line_ending])
        )

    def data_line(self, row: dict, headers: list[str]) -> str:
        line = _format_csv_line([row.get(header, "x") for header in headers])
        return self.rarely(["", line + ",surplus", "too short"], line, 0.02)

    def report_body(self) -> str:
        start = day("2017-10-20") + datetime.timedelta(self.randrange(45))
        end = start + datetime.timedelta(self.choice([-1, 0, 3, 6]))
        settings = [
            [
                "Date/Time Generated",
                self.choice(
                    ["1/2/18 12:05 AM", "9/24/17 2:30 AM", "12/31/99 12:00 PM", "soon"]
                ),
            ],
            ["Report Time Zone", self.choice(["Europe/Lisbon", ""])],
            [
                "Date Range",
                self.rarely(["last week"], f"{start:%m/%d/%y} - {end:%m/%d/%Y}", 0.05),
            ],
            [
                "Campaign",
                self.choice(
                    [
                        'Equals:Red, "green"',
                        'Equals:Red, "green"',
                        "Equals:Equals:x",
                        "Any",
                    ]
                ),
            ],
            ["Campaigns", "not this one"],
            ["Note", "Report Fields"],
            [],
        ]
        padding = self.choice(["", ",,,"])
        preamble = [
            _format_csv_line(setting) + padding
            for setting in self.sample(settings, self.choice([0, 6, 7, 7, 7]))
        ]
        completions_header = self.choice(["Video Completions", "Video.Completions"])
        headers = self.jumbled(
            [
                "Date",
                "Site",
                "Package/Roadblock",
                "Placement",
                "Impressions",
                "Clicks",
                completions_header,
            ]
        )
        rows = [
            {
                "Date": self.choice([self.month_first, self.year_first])(
                    day("2017-10-27") + datetime.timedelta(day_offset)
                ),
                "Site": self.choice(SITES),
                "Package/Roadblock": self.choice(NAMES),
                "Placement": self.choice(NAMES),
                "Impressions": self.rarely(["n/a", "1.5", " 7", "+7"], self.count(900)),
                "Clicks": self.count(9),
                completions_header: self.count(50),
            }
            for day_offset in self.choices(range(4), k=self.choice([0, 5, 12]))
        ]
        summed_columns = ("Impressions", "Clicks")
        totals = {
            name: sum(row[name] for row in rows if isinstance(row[name], int))
            for name in summed_columns
        }
        totals["Clicks"] = self.rarely([totals["Clicks"] + 1, "---"], totals["Clicks"])
        total_lines = [
            "Grand Total:,"
            + _format_csv_line([totals.get(header, "---") for header in headers[1:]])
        ]
        footer = self.rarely(
            [[], [*total_lines, "after,the,total", "Grand Total:,1,1,1,1,1,1"]],
            total_lines,
        )
        data_lines = [self.data_line(row, headers) for row in rows]
        marker = self.rarely(["Fields", '"Report Fields"'], "Report Fields") + padding
        return self.as_text_file(
            [*preamble, marker, _format_csv_line(headers), *data_lines, *footer]
        )

    def verification_body(self) -> str:
        headers = self.jumbled(
            [
                "Date",
                "Campaign Name",
                "Media Property",
                "Placement Name",
                "Billable Impressions",
            ]
        )
        rows = [
            {
                "Date": self.month_first(
                    day("2017-10-27") + datetime.timedelta(self.randrange(4))
                ),
                "Campaign Name": self.choice(["winter", "NA", "na", None]),
                "Media Property": self.choice(SITES),
                "Placement Name": self.choice([*NAMES, "NA"]),
                "Billable Impressions": self.rarely(
                    ["NA", "1,200", "9" * 20], self.count(900)
                ),
            }
            for _ in range(self.choice([0, 8, 25]))
        ]
        return self.as_text_file(
            [_format_csv_line(headers), *(self.data_line(row, headers) for row in rows)]
        )

    def cell(self, value):
        """Simulate manual data entry by sometimes converting a date or number to text or replacing it."""
        if isinstance(value, datetime.date):
            return self.rarely([self.year_first(value)], value, 0.3)
        if isinstance(value, int | float):
            return self.rarely(
                [str(value), str(value), "NA", "--", "1e3", 2.5], value, 0.2
            )
        return value

    def sheet(self, layout: dict, rows: list[dict]) -> list[list]:
        header_to_column = {column.header: name for name, column in layout.items()}
        headers = self.jumbled(list(header_to_column))
        data_rows = (
            [
                self.cell(row.get(header_to_column.get(header), "x"))
                for header in headers
            ]
            for row in rows
        )
        malformed_rows = [[], [""], [None] * 14 + ["aside"]]
        return [
            self.rarely([[]], headers, 0.04),
            *(self.rarely(malformed_rows, row) for row in data_rows),
        ]

    def as_workbook(self, sheets: dict[str, list]) -> bytes:
        sheets |= self.rarely(
            [{"notes": [["Remember"], ["to call"]]}, {"blank": []}], {}, 0.4
        )
        sampled_sheets = self.sample(
            list(sheets.items()), len(sheets) - self.rarely([1], 0, 0.2)
        )
        return make_workbook(
            dict(sampled_sheets), self.choice(["shared", "inline", "runs"])
        )

    def plan_body(self) -> bytes:
        def make_line() -> dict:
            # Draw from a few seeds so the same lines recur across workbooks and revisions largely overlap.
            line_generator = _EdgeCaseGenerator(self.randrange(14))
            dates = {
                name: line_generator.day()
                for name, column in PLAN_COLUMNS.items()
                if column.kind == "date"
            }
            return (
                line_generator.plan_line(0)
                | dates
                | self.rarely([{"rate": self.money()}, {"supplier": None}], {})
            )

        sheet_names = ["2h", "q4", *self.rarely([["extra"]], [])]
        sheets = {
            name: self.sheet(
                PLAN_COLUMNS, [make_line() for _ in range(self.choice([0, 6, 12]))]
            )
            for name in sheet_names
        }
        return self.as_workbook(sheets)

    def search_body(self) -> bytes:
        def make_row() -> dict:
            return self.search_row("impressions", "cost", "account") | {
                "tactic": self.choice(TACTICS)
            }

        sheets = {
            name: self.sheet(layout, [make_row() for _ in range(12)])
            for name, layout in SEARCH_SHEETS.items()
        }
        return self.as_workbook(sheets)
