"""Small test extracts that cover edge cases and malformed input.

All values are synthetic, including the deliberately corrupted text and CSV files.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from campanel.plans.load import FIELD_CODES
from campanel.sources.schemas import SCHEMAS

NAN = float("nan")
HEADER = "code_year,provider_code,ref_year,Course_level,citizenship,primary_BFOE,EFTSL"

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}
_CODES = range(1, 61)
_YEARS = range(2011, 2019)
_SUBSECTORS = ["university", "for_profit", "vocational"]
_NAMES = [
    "The {} College Pty Ltd",
    "{} College",
    "{}  COLLEGE, Limited ",
    '{} "Colege"',
    "École\n{}",
    "The Ltd",
    "NA",
    "",
]
_TITLES = [
    "Renew registration 3 May {}",
    "  Notice\tof conditions\n1 June {}.0 \xa0",
    "Reject application 9 July {}.",
    "Cancel accreditation\u30002 May {}",
    "Extension of time 5 May {}",
    "Approve 1 May {}d",
    "Approve 1 May {}.5",
    " Conditions May {}",
    "{}",
    "Approve 1 May pending",
    "Approve 1 May 1234567890",
    " \t",
    "",
]
_TEXTS = [
    "Professional and casual staff; SSR high.",
    'Unconditional, "as asked" \\ see\r\nnext line',
    "staff ratio, staff\nratio, attrition, Attrition",
    "successprogress naïvesuccess success2 success 🎓",
    "Nothing of note.",
    "NULL",
    "",
]
_RECORDS = [
    "{key},{code},{year},Undergrad,Domestic,06 Health,12.5",
    '"{key}","{code}","{year}","Under""grad","","11 Food, Hospitality and Personal Services","-0.25"',
    "{key},NA,#N/A, Undergrad ,NULL,N/A,NaN",
    ",007,{year},Undergrad,Domestic,06 Health,3",
    "{key},{code},2147483648,Undergrad,Domestic,06 Health,1",
    "{key},9223372036854775808,{year},Undergrad,Domestic,06 Health,1",
    "{key},{code},{year},Undergrad,Domestic,06 Health,1e3",
    "{key},{code},{year},Undergrad,Domestic,06 Health,5.",
    "{key},{code},{year},Undergrad,Domestic,06 Health, 5",
    "{key},{code},{year},Undergrad,Domestic,06 Health,٥",
    "{key},{code},{year},Undergrad,Domestic,06 Health," + "9" * 400,
    '{key},{code},{year},Under"grad,Domestic,06 Health,1',
    '{key},{code},{year},"Undergrad"x,Domestic,06 Health,1',
    '{key},{code},{year},Undergrad,Domestic,"06 Health,1',
    "{key},{code},{year}",
    ",,,,,,",
    ",,,,,,,",
    HEADER,
    " ",
    "",
]
_HEADERS = [HEADER] * 6 + [
    "\ufeff" + HEADER,
    "\n\n" + HEADER,
    '"' + HEADER.replace(",", '","') + '"',
    HEADER + ",",
    HEADER + ",EFTSL",
    HEADER.lower(),
    HEADER.replace("citizenship", 'citizen"ship'),
    HEADER.replace("Course_level,citizenship", "citizenship,Course_level"),
]


def write_extracts(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write the given rows as Parquet extracts. Extracts missing from `tables` are written empty."""
    for name, source in SCHEMAS.items():
        schema = pa.schema(
            {
                column: _ARROW_TYPES[data_type]
                for column, data_type in source.types.items()
            }
        )
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)


class EdgeCaseRowGenerator(random.Random):
    """Generates random rows with edge cases for every extract."""

    def tables(self) -> dict[str, list[tuple]]:
        keys = [
            (f"{code}-{year}", code, year) for code in range(1, 65) for year in _YEARS
        ]
        return {
            "providers": [self.provider(code) for code in _CODES],
            "student_load": self.with_repeats(
                [self.load_line(i, self.choice(keys)) for i in range(2500)]
            ),
            "load_files": [self.load_file(i, keys[:40]) for i in range(60)],
            "success_overall": self.with_repeats(
                [
                    (*map(self.maybe, key), "name", self.rate(80))
                    for key in self.most_of(keys)
                ]
            ),
            "success_cohorts": self.cohort_rates(
                keys, ["domestic", "international", "overall"], 80
            ),
            "attrition_cohorts": self.cohort_rates(
                keys, ["overall", "domestic", "international", "Domestic"], 20
            ),
            "academic_staff": [
                self.staff_return(key) for key in self.sample(keys, 420)
            ],
            "staff_revisions": self.with_repeats(
                [
                    (
                        i,
                        *self.staff_return(self.choice(keys[::6])),
                        self.random() < 0.2,
                        self.time(),
                    )
                    for i in range(200)
                ]
            ),
            "sector_averages": [
                (
                    subsector,
                    year,
                    self.figure(15, 30),
                    self.figure(30, 50),
                    self.figure(0.2, 0.6, [NAN, 1.0]),
                )
                for subsector in [*_SUBSECTORS, "unused"]
                for year in _YEARS[2:]
            ],
            "regulator_outcomes": self.with_repeats(
                [self.outcome(i) for i in self.sample(range(5000), 1500)]
            ),
            "provider_register": self.with_repeats(
                [
                    (
                        self.regulator_id(self.randint(30, 100)),
                        self.name(self.choice(_CODES)),
                        "x",
                    )
                    for _ in range(80)
                ]
            ),
        }

    def provider(self, code: int) -> tuple:
        prv = self.regulator_id(code if self.random() < 0.9 else 1)
        affiliation = self.choice(["A", "", None])
        status = self.choice(["former", None])
        subsector = self.maybe(self.choice([*_SUBSECTORS * 3, "University"]))
        return (
            code,
            self.name(code),
            prv,
            affiliation,
            status,
            "p",
            self.maybe("t"),
            "o",
            subsector,
        )

    def load_line(self, line_id: int, key: tuple) -> tuple:
        level = self.choice(
            [
                "Undergrad",
                "Postgrad by course",
                "\tUndergrad\xa0",
                "UNDERGRAD",
                "Enabling",
                None,
            ]
        )
        citizenship = self.choice(
            ["Domestic", "International", " International", "Unknown", None]
        )
        field = self.choice([*list(FIELD_CODES)[3:9], "06 Health ", None])
        eftsl = self.choice([10.1, 20.2, 30.3, 30.3, 45.0, 70.0, -10.1, 0.0, NAN, None])
        return (
            line_id,
            *map(self.maybe, key),
            self.course(),
            level,
            citizenship,
            field,
            eftsl,
            self.time(),
        )

    def load_file(self, file_id: int, keys: list[tuple]) -> tuple:
        records = [
            self.choice(_RECORDS[:2] * 5 + _RECORDS).format(
                key=key, code=code, year=year
            )
            for key, code, year in self.choices(keys, k=self.choice([0, 1, 12, 30]))
        ]
        line_ending = self.choice(["\n", "\r\n"])
        text = line_ending.join([self.choice(_HEADERS), *records]) + self.choice(
            ["", line_ending]
        )
        return (
            file_id,
            self.maybe("load.csv"),
            self.time(),
            self.choice([text] * 15 + [None, "", "\ufeff"]),
        )

    def cohort_rates(
        self, keys: list[tuple], cohorts: list[str], base_rate: float
    ) -> list[tuple]:
        return self.with_repeats(
            [
                (self.maybe(key), cohort, self.rate(base_rate))
                for cohort in cohorts
                for key, _, _ in self.most_of(keys)
            ]
        )

    def staff_return(self, key: tuple) -> tuple:
        edge_cases = [None, NAN, 0.0, -1.0, 6.0]
        metrics = [
            self.figure(low, high, edge_cases)
            for low, high in [(5, 9), (2, 5), (1, 3), (1, 4)]
        ]
        return (
            *key,
            self.name(key[1] % 60),
            *metrics,
            self.choice(["3", "3", "<5", "3\n", "", "٣", None]),
        )

    def outcome(self, outcome_id: int) -> tuple:
        return (
            outcome_id,
            self.regulator_id(self.randint(1, 70)),
            self.choice(["01/02/2015", "N/A"]),
            self.maybe(
                self.choice(_TITLES[:1] * 8 + _TITLES).format(self.randint(2011, 2020))
            ),
            self.maybe(self.choice(_TEXTS), 0.2),
            self.choice([self.course(), "Rejected", None, None, None]),
            self.choice(["Decision"] * 8 + ["Decision ", "decision", None]),
            self.choice(
                [
                    "Registration",
                    "Re-accreditation",
                    "\xa0Accreditation\t",
                    "registration",
                    None,
                ]
            ),
        )

    def regulator_id(self, number: int) -> str | None:
        return self.maybe(
            self.choice(["PRV{}"] * 12 + ["PRV{} ", "\xa0PRV{}", "prv{}", " "]).format(
                number
            )
        )

    def name(self, code: int) -> str | None:
        stem = "".join(random.Random(code // 2).choices("abcdefgh", k=7))
        return self.maybe(self.choice(_NAMES).format(stem))

    def course(self) -> str | None:
        return self.maybe(f"CRS{self.randint(1, 200)}")

    def rate(self, base_rate: float) -> float | None:
        return self.figure(
            base_rate - 15, base_rate + 15, [None, NAN, -2.0, 100.0, 104.0]
        )

    def figure(self, low: float, high: float, edge_cases=(None, NAN)) -> float | None:
        return (
            self.choice(edge_cases)
            if self.random() < 0.08
            else round(self.uniform(low, high), 2)
        )

    def time(self) -> datetime:
        return datetime(2015, 3, 28, 2, 30) + timedelta(hours=12 * self.randint(0, 5))

    def maybe(self, value, null_probability: float = 0.04):
        return None if self.random() < null_probability else value

    def most_of(self, keys: list[tuple]) -> list[tuple]:
        return self.with_repeats([key for key in keys if self.random() < 0.9])

    def with_repeats(self, rows: list[tuple]) -> list[tuple]:
        return rows + self.choices(rows, k=len(rows) // 30)
