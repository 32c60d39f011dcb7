"""Generate a full set of small test tables dominated by edge cases.

All names, texts and malformed values are synthetic. A third of the rows of each review table share
one hot key, and timestamps are clustered to produce ties and exact boundary values.
"""

import csv
import io
import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from starsift.schemas import TABLES
from tests.helpers import arrow_table

NO_BREAK, WIDE_SPACE, ACCENT, BYTE_ORDER_MARK = map(chr, (0xA0, 0x3000, 0x301, 0xFEFF))

WORDS = [
    *"good GOOD bad slow not the a x Transfers transfer stopped working login pin shopping".split(),
    *'top up quick was 4g v2 42 can\'t e-mail İyi ΟΔΟΣ straße ሰላም 𝒜 ½ 👍 ... fee, "ok"'.split(),
    f"cafe{ACCENT}",
]
EDGE_CASE_TEXTS = [
    *[
        None,
        "",
        " ",
        NO_BREAK + WIDE_SPACE,
        "\t\n",
        "N/A",
        "nan",
        "👍",
        "good",
        " good ",
    ],
    *['"', '""', '\\"', "slash\\", "#hash", "nul\0byte"],
    *["a,b", "line\nbreak", "line\r\nbreak", "lone\rreturn"],
    "good " * 512 + "bad " * 600,
]
THEMES = [
    *[
        None,
        "",
        " ",
        "nan",
        " nan ",
        "nan,Fees",
        "NLP_FAILED",
        "Fees,,Fees",
        "fees",
        "𝒜, ｚ",
    ],
    *["General/Other"] * 6,
    *[
        "Fees",
        "Access",
        "Fees, Access",
        f"\tAccess ,{NO_BREAK}Speed,Fees",
        "Speed,Cards,Fees",
    ]
    * 2,
]
RATINGS = [
    *"1 2 3 4 5 5 1 4.0 4.7 -1.5 9 3,5 five nan Infinity 4d 0x4 +4 .5 5. 4e0 25e-1 1e400".split(),
    *[
        None,
        "",
        " 4 ",
        "\t4",
        "4\n",
        "٤",
        "2147483647.9",
        "2147483648",
        "-2147483648.5",
        "-",
        ".",
    ],
    "4.9999999999999999999",
]
SCORES = [
    *"0.5 0.25 0.98765 0.00005 -0.00005 4e-05 1E-1 9.99994 9.99995 -9.99995 12.0 1e999".split(),
    *[None, "nan", "NaN", " nan", "high", "0,87", " 0.3 ", "", "inf", *["0.9"] * 8],
]
DATES = [
    *[
        "2024-01-05",
        "2024-1-5",
        " 2024-01-05 ",
        f"{NO_BREAK}2024-02-29\t10",
        "2023-02-29",
        None,
    ],
    *[
        "2024-01-05 10:00:00",
        "2024-01-05T10:00:00",
        "2024-01-05 24:00:00",
        "2024",
        "05/01/2024",
    ],
    "",
]
BANK_NAMES = [
    *["ALP"] * 12,
    *[
        " ALP ",
        "alp",
        "BET",
        "Beta Bank",
        f"{NO_BREAK}Shared App",
        "Gamma",
        "Bta Bnk",
        "Gama",
    ],
    *["AL", "Alpha Bnak", "DEL", "Nobody at all", None, "", " "],
]
LABELS = [*["POSITIVE", "NEGATIVE"] * 4, "UNCERTAIN", "FAILED", None, "nan", "positive"]
APP_IDS = ["alpha.main", "alpha.main", "alpha.lite", "beta", "lost", "untracked"]

FIXED_TABLES = {
    "banks": [
        (1, "Alpha Bank", "Shared App"),
        (2, " Beta Bank ", "Shared App"),
        (3, "Beta Bank", " "),
        (7, "Gamma", "Alpha Bank"),
        (9, "Unreviewed", None),
    ],
    "bank_roster": [
        (5, "Alpha Bank", None),
        (1, "Alpha Bank", "x" * 101),
        (2, None, "x" * 101),
        (9, "Alpha Bank", "Alpha Two"),
        (3, "ALPHA BANK", ""),
        (4, "𝒜" * 100, None),
        (6, "Gamma", "Alpha Bank"),
        (7, "n" * 101, None),
        (8, "Beta Bank", None),
    ],
    "apps": [
        ("alpha.main", "ALP"),
        ("alpha.lite", "ALP"),
        ("beta", " BET"),
        ("lost", "DEL"),
        ("silent", "Gamma"),
    ],
    "abbreviations": [
        ("ALP", "Alpha Bank"),
        ("BET", "Beta Bank"),
        ("DEL", "Delta Bank"),
        ("Gamma", "Alpha Bank"),
        ("PAD", " Beta Bank "),
    ],
    "theme_rules": [
        (9, "Access", ["login", "pin", "pin", None, "top up"]),
        (2, "Speed", ["slow", "transfer", "stop work", "ui"]),
        (4, "Fees", ["fee", "slow", "FEE", "not  good"]),
        (5, "Unused", []),
    ],
    "lexicon": [
        ("good", None, False, 1, Decimal("0.1")),
        ("quick", "quick", False, 2, Decimal("0.2")),
        ("bad", None, False, -1, Decimal("-0.3")),
        ("slow", None, False, -1, None),
        ("not", None, True, -1, Decimal("-13")),
        ("the", "thee", True, 0, Decimal("0")),
        ("up", None, True, 0, None),
        ("was", "the", False, 0, None),
        ("transfers", "transfer", False, 0, None),
        ("transfer", "move", False, 0, None),
        ("stopped", "stop", False, 0, None),
        ("working", "work", False, 0, None),
        ("42", None, False, 1, Decimal("1.5")),
    ],
    "tagger_weights": [
        ("bias", "NOUN", 1),
        ("end=ing", "VERB", 1),
        ("end=ped", "VERB", 2),
        ("prev=stopped", "VERB", 1),
        ("prev=", "NOUN", -2),
        ("next=,", "OTHER", 2),
        ("next=,", "OTHER", 1),
    ],
    "lemma_rules": [
        (1, "VERB", "stopped", "halt", True),
        (5, "VERB", "ed", "", False),
        (3, "VERB", "ing", "", False),
        (4, "NOUN", "s", "", False),
        (2, "NOUN", "ss", "ss", False),
    ],
}


def write_tables(folder: Path, tables: dict[str, list]) -> str:
    """Write every known table as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in TABLES.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def generate_edge_case_tables(seed: int = 0, size: int = 600) -> dict[str, list]:
    rng = random.Random(seed)
    choice = rng.choice

    def make_text() -> str | None:
        if rng.random() < 0.3:
            return choice(EDGE_CASE_TEXTS)
        return " ".join(rng.choices(WORDS, k=rng.randint(1, 7)))

    def make_skewed_key() -> int:
        return 7 if rng.random() < 1 / 3 else rng.randrange(-5, size * 4, 4)

    def make_timestamp() -> datetime:
        start = choice(
            [
                datetime(2024, 3, 9, 20),
                datetime(2024, 3, 16, 20),
                datetime(1969, 12, 31),
            ]
        )
        return start + timedelta(
            hours=rng.randrange(60), microseconds=choice([0, 0, 0, 1])
        )

    def make_feed_row(review_id: int, fetched_at: datetime) -> tuple:
        locale = choice(
            [("en", "et")] * 6
            + [("EN", "et"), (None, "et"), ("en", None), ("am", "us")]
        )
        state = (
            make_text(),
            choice([None, 0, 1, 1, 1, 2, 2, 3, 5, 6]),
            choice([None, *[make_timestamp()] * 9]),
        )
        duplicate = "good", 5, datetime(2024, 3, 10, 2, 30)
        return (
            review_id,
            choice(APP_IDS),
            *locale,
            *choice([state, state, duplicate]),
            fetched_at,
        )

    def make_review_row() -> tuple:
        review_date = date(2023, 12, 1) + timedelta(
            days=choice([0, 1, 28, 29, 30, 31, 32, 60, 125])
        )
        score = choice(
            [None, "0.5", "0.5001", "0", "1", "0.9", "-0.25", f"{rng.random():.4f}"]
        )
        return (
            choice([1, 1, 2, 3, 7, 404]),
            make_text(),
            choice([-1, 0, 1, 1, 2, 3, 4, 5, 5, 9]),
            choice([None, date(1970, 1, 1), *[review_date] * 12]),
            choice(LABELS),
            score and Decimal(score),
            choice(THEMES),
            choice(["Store", "Web form"]),
        )

    def make_staged_row(row_id: int) -> tuple:
        label = choice([*LABELS, "L" * 51, "𝒜" * 50])
        fields = (
            make_text(),
            choice(BANK_NAMES),
            choice(RATINGS),
            choice(DATES),
            label,
            choice(SCORES),
        )
        return (
            row_id,
            choice([None, make_skewed_key(), make_skewed_key()]),
            *fields,
            choice(THEMES),
        )

    def make_json_line(row: tuple) -> str | None:
        record = dict(
            zip(TABLES["review_feed"], row[:6]), at=row[6] and f"{row[6]:%F %T}"
        )
        overrides = choice(
            [{}] * 8
            + [{"score": value} for value in ("5", 4.0, 2**31, True, [5])]
            + [{"review_id": value} for value in (None, "7", 2**63, 2**63 - 1)]
            + [
                {"at": value}
                for value in ("2024-02-30 10:00:00", "2024-01-05", 20240105, "")
            ]
            + [
                {"app_id": None},
                {"reply": {"score": "nested", "at": 1}},
                {"Score": "other case"},
            ]
        )
        line = json.dumps(record | overrides, ensure_ascii=choice([True, False]))
        malformed = [
            None,
            NO_BREAK,
            line[:-1],
            line + line,
            f"{line},{line}",
            f"{line}]",
            f"[{line}]",
        ]
        return choice(
            [line] * 20
            + [f" {line}\t", line.replace('"', "'"), "null", "7", *malformed]
        )

    def make_csv_export() -> str:
        columns = "review rating bank app_name bank_name date source identified_theme(s) Review"
        header = rng.sample(columns.split(), rng.randint(6, 9))
        field_counts = [len(header)] * 6 + [len(header) + 1, 2, 1, 0]
        buffer = io.StringIO()
        newline = choice(["\n", "\r\n"])
        quoting = choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        records = (
            [make_text() for _ in range(choice(field_counts))]
            for _ in range(rng.randrange(8))
        )
        csv.writer(buffer, lineterminator=newline, quoting=quoting).writerows(
            [header, *records]
        )
        content = (
            choice(["", "", BYTE_ORDER_MARK, BYTE_ORDER_MARK + newline])
            + buffer.getvalue()
        )
        return choice(
            [content] * 4 + [content.removesuffix(newline)] * 4 + ["", BYTE_ORDER_MARK]
        )

    feed_rows = [
        make_feed_row(*pair)
        for pair in sorted({(make_skewed_key(), make_timestamp()) for _ in range(size)})
    ]
    reviews = [make_review_row() for _ in range(size)]
    reviews += reviews[:20] + reviews[:1] * 40
    return FIXED_TABLES | {
        "review_feed": rng.sample(feed_rows * 2, len(feed_rows) * 3 // 2),
        "feed_lines": [
            (n, f"dump-{n % 3}", make_json_line(row)) for n, row in enumerate(feed_rows)
        ],
        "export_files": [
            (n, f"export-{n}.csv", make_csv_export()) for n in range(size // 6)
        ],
        "collected_reviews": [
            (
                n,
                make_text(),
                choice(RATINGS),
                choice(DATES),
                choice(BANK_NAMES),
                choice([None, "Store"]),
            )
            for n in range(size)
        ],
        "staged_reviews": [
            make_staged_row(n) for n in rng.sample(range(size * 2), size)
        ],
        "reviews": [
            (n * 3 - 5, *row) for n, row in enumerate(rng.sample(reviews, len(reviews)))
        ],
    }
