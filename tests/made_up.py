"""Builders for test input tables. All names, contributions and corrupted files are synthetic."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from obole.layouts import DATED_OUTPUTS, published_name
from obole.plans.geography import district_lookup
from obole.plans.register import Register
from obole.roster import Roster
from obole.sources.tables import SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

# By code point, "Élan" sorts last among the names, while its code sorts second.
ROSTER = Roster(
    codes={
        "Aube": "ABO",
        "Élan": "EC",
        "Le cœur": "MCO",
        "Rivages": "PRO",
        "Union": "UV",
    },
    aliases={
        "Union  (ancien nom)": "Union",
        "Aube - L’équipe": "Aube",
        "Vieux nom": "Dissous",
    },
)
HEADER = (
    "Nom, prénom;Code postal;Année financière;Entité politique;Type d'entité politique;"
    "Montant total"
)


class SimulatedFailure(Exception):
    """Raised to simulate a job failure."""


def stop(*_, **__):
    raise SimulatedFailure


def archive_date(day: int) -> date:
    """Return the date of ``day`` in the test archive, where day 1 is Monday, 4 March 2024."""
    return date(2024, 3, 3) + timedelta(day)


def make_contribution(
    name, party, year=2024, amount="100,00", code="A1A1A1", on=1, kind="Parti"
) -> tuple:
    """Build one raw row of the contributions table."""
    return (
        archive_date(on),
        name,
        code,
        None if year is None else str(year),
        party,
        kind,
        amount,
    )


def make_arrow_table(schema: str, rows: list[tuple]) -> pa.Table:
    fields = [
        (name, ARROW_TYPES[dtype]) for name, dtype in map(str.split, schema.split(","))
    ]
    names = [name for name, _ in fields]
    return pa.Table.from_pylist(
        [dict(zip(names, row)) for row in rows], pa.schema(fields)
    )


def make_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame. ``schema`` is either a DDL string or the name of an input table."""
    ddl = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(make_arrow_table(ddl, rows), ddl)


def register(spark: SparkSession, contributions: list[tuple]) -> Register:
    return Register(make_df(spark, "contributions", contributions), ROSTER)


def make_district_lookup(spark: SparkSession) -> DataFrame:
    rows = [
        (1, "A1A1A1", "001", "Amont", "Bourg", "Nord"),
        (2, "B2B2B2", "002", "Aval", "Port", "Sud"),
    ]
    return district_lookup(make_df(spark, "postal_districts", rows))


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write all input tables as Parquet. Omitted tables are empty, except the party configuration."""
    tables = {
        "parties": ROSTER.codes.items(),
        "party_aliases": ROSTER.aliases.items(),
    } | tables
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        arrow_table = make_arrow_table(schema, list(tables.get(name, [])))
        pq.write_table(arrow_table, folder / f"{name}.parquet", row_group_size=500)
    return str(folder)


MISSING_VALUES = [None, "", "NA"]
DIRTY_NAMES = [
    *MISSING_VALUES,
    *[
        "Roy, Léa",
        "ROY, LÉA",
        " Roy, Léa ",
        "Roy, Lea",
        "Roi, Lia",
        "Roi, Liane",
        "Ro",
        "R",
        " ",
    ],
    *[
        'dit "le Grand"',
        "a;b",
        "deux\nlignes",
        "fin\r",
        '"',
        "Cœur d’or €",
        "Łukasz 😀",
        "Lukasz 😀",
    ],
    *[
        "Succession " + "très longue " * 150,
        "Succession " + "très longue " * 150 + "!",
        "A1A1A1",
    ],
]
DIRTY_POSTAL_CODES = [
    *MISSING_VALUES,
    "a1a 1a1",
    "b2b-2b2",
    "Z9Z9Z9",
    "A1A1A1 ",
    " - ",
    "é1é",
]
KNOWN_POSTAL_CODES = [
    "A1A1A1",
    "B2B2B2",
    "C3C3C3",
    "D4D4D4",
    "E5E5E5",
    "F6F6F6",
    "G7G7G7",
]
DIRTY_YEARS = [
    *MISSING_VALUES,
    " 2023 ",
    "2020-2021",
    "2O22",
    "+202",
    "2023\n",
    "\t2023",
    "٢٠٢٣",
    "0001",
]
DIRTY_PARTIES = [
    *MISSING_VALUES,
    "aube",
    "Elan",
    "Union (ancien nom)",
    "Dissous",
    *ROSTER.aliases,
]
DIRTY_ENTITY_TYPES = [*MISSING_VALUES, "parti", "Parti ", "Candidat"]
DIRTY_AMOUNTS = [
    "50",
    "49,99",
    "49,995",
    "0",
    "-12,345",
    "+7.5",
    " 2,50 ",
    "-0,004",
    "1234567,5",
]
UNPARSEABLE_AMOUNTS = [
    *MISSING_VALUES,
    "1 234,50",
    "1e3",
    "5,",
    ",5",
    "5\n",
    "1,2,3",
    "1" * 16,
]


def make_dirty_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate small random tables with a high rate of each kind of data quality issue."""
    rng = random.Random(seed)
    contributions = _make_dirty_contributions(rng)
    downloads, lines = _make_dirty_downloads(rng, contributions)
    return {
        "contributions": contributions,
        "monthly_contributions": [
            (date(2023, 5, 1) + 18 * (snapshot - archive_date(0)), *fields)
            for snapshot, *fields in contributions
        ],
        "postal_districts": _make_dirty_postal_districts(),
        "downloads": downloads,
        "download_lines": lines,
        "output_files": _make_dirty_listing(rng),
        "posts": _make_dirty_posts(),
        "published_lines": _make_dirty_published_lines(rng),
    }


def _make_dirty_contributions(rng: random.Random) -> list[tuple]:
    def maybe_replace(value, replacements: list, probability: float):
        return rng.choice(replacements) if rng.random() < probability else value

    donors = [
        (
            maybe_replace(f"Donateur {rng.getrandbits(32):x}", DIRTY_NAMES, 0.5),
            maybe_replace(
                rng.choice(KNOWN_POSTAL_CODES[: rng.randint(1, 7)]),
                DIRTY_POSTAL_CODES,
                0.25,
            ),
        )
        for _ in range(110)
    ]

    def make_row(max_year: int) -> tuple:
        year = max_year - rng.choice([0, 0, 1, 1, 2, 3, 5])
        amount = maybe_replace(
            f"{rng.randrange(400)},{rng.choice(['00', '50', '33'])}", DIRTY_AMOUNTS, 0.2
        )
        return (
            *maybe_replace(rng.choice(donors), [("Anonyme", "Z0Z0Z0")], 0.2),
            maybe_replace(str(year), DIRTY_YEARS, 0.1),
            maybe_replace(rng.choice(ROSTER.names), DIRTY_PARTIES, 0.15),
            maybe_replace("Parti", DIRTY_ENTITY_TYPES, 0.05),
            maybe_replace(amount, UNPARSEABLE_AMOUNTS, 0.1 if year < 2023 else 0.01),
        )

    snapshot_rows, rows = [make_row(2023) for _ in range(300)], []
    snapshot_rows.append(
        ("Mécène", "C3C3C3", "2021", "Aube", "Parti", "999999999999999,99")
    )
    for day in (1, 2, 5, 6, 8, *range(9, 18)):
        snapshot_rows = [
            row for row in snapshot_rows if rng.random() > 0.02
        ] + rng.sample(snapshot_rows, 2)
        snapshot_rows += [
            make_row(2023 if day < 6 else 2024) for _ in range(100 if day == 6 else 8)
        ]
        for index in rng.sample(range(len(snapshot_rows)), 3):
            name, _, *other_fields = snapshot_rows[index]
            snapshot_rows[index] = (name, rng.choice(KNOWN_POSTAL_CODES), *other_fields)
        rows += [
            (archive_date(day), *fields)
            for fields in snapshot_rows
            if rng.random() > 0.01
        ]
    # Add one snapshot with no tracked party and another with no parseable year.
    rows += [
        make_contribution("Seul", "Dissous", on=3),
        make_contribution("Seul", "Aube", year="?", on=7),
    ]
    rng.shuffle(rows)
    return rows


def _make_dirty_postal_districts() -> list[tuple]:
    return [
        (90, "A1A1A1", "009", "Ailleurs", "Bourg", "Nord"),
        (3, "A1A1A1", "001", 'Amont, dit "le Haut"', "Bourg", "Nord"),
        (4, "B2B2B2", "002", "Aval ", None, "Nord"),
        (5, "C3C3C3", "003", "Aval ", "Port", "NA"),
        (7, "D4D4D4", "003", "Île\r\nŒuvre Ł", "Port", "Sud"),
        (8, "E5E5E5", "", "NA", "", None),
        (9, "E5E5E5", "005", "Second", "Port", "Sud"),
        (11, "NA", "006", "Sans code", "Port", "Sud"),
        (12, None, "007", "Sans code non plus", "Port", "Sud"),
        (13, "F6F6F6", None, "Aval ", "Port", "Sud"),
        (14, "G7G7G7", "008", "#8 \\ plaine", "Port", "Sud"),
    ]


def encode_line(fields, always_quote: bool = False) -> bytes:
    """Encode one extract line. Newlines become spaces, since downloaded fields never contain them."""

    def format_field(field: str | None) -> str:
        text = (field or "").replace("\n", " ")
        quoted = '"' + text.replace('"', '""') + '"'
        return quoted if always_quote or set(text) & set(';"') else text

    return ";".join(map(format_field, fields)).encode("cp1252", "replace")


def _make_dirty_downloads(
    rng: random.Random, contributions: list[tuple]
) -> tuple[list, list]:
    default_header = HEADER.encode("cp1252")
    reordered_header = encode_line(
        ["", *reversed(HEADER.upper().split(";")), "Code-Postal", "x"], True
    )
    malformed_lines = [
        b"",
        b"a;b",
        b'"open;b;c;d;e;f',
        b'a"b;c;d;e;f;g',
        b'"a"b;c;d;e;f;g',
        b";;;;;;",
    ]
    colliding_header = b"a;A;a_2;a;;_; \x8cuf \xc6\x9f\xdf\x81l\x92O"

    def sample_rows() -> list[tuple]:
        return [row[1:] for row in rng.sample(contributions, 150)]

    def make_body() -> list[bytes]:
        return [
            *map(encode_line, sample_rows()),
            *malformed_lines,
            b";;;;;",
            b'\x81\x9d;"NA";2024;Aube;Parti;""',
        ]

    reordered_lines = [
        encode_line(["?", *row[::-1], "X", None], rng.random() < 0.5)
        for row in sample_rows()
    ]
    attempts = [
        (f"{archive_date(4)}contributions.csv", 1, 200, default_header, make_body()),
        (f"{archive_date(10)}contributions.csv", 2, 200, default_header, make_body()),
        (
            f"{archive_date(10)}contributions.csv",
            2,
            299,
            reordered_header,
            reordered_lines + malformed_lines,
        ),
        (f"{archive_date(10)}contributions.csv", 3, 300, default_header, make_body()),
        (f"{archive_date(10)}contributions.csv", 4, 200, default_header, []),
        (
            f"{archive_date(16)}contributions.csv",
            1,
            200,
            default_header,
            malformed_lines,
        ),
        (f"{archive_date(18)}contributions.csv", 9, 200, default_header, make_body()),
        (f"{archive_date(18)}contributions.csv", 8, 200, default_header, make_body()),
        (f"{archive_date(19)}contributions.csv", 1, None, default_header, make_body()),
        (f"{archive_date(19)}contributions.csv", 1, 200, None, make_body()),
        (f"{archive_date(19)}contributions.csv", 1, 200, b"", make_body()),
        (
            f"{archive_date(19)}contributions.csv",
            1,
            200,
            default_header + b';"open',
            make_body(),
        ),
        (
            f"{archive_date(19)}contributions.csv",
            1,
            200,
            colliding_header,
            malformed_lines,
        ),
        (
            f"{archive_date(19)}Contributions.csv",
            1,
            200,
            default_header,
            malformed_lines,
        ),
        (
            f"{archive_date(19)}contributions.csv\n",
            1,
            200,
            default_header,
            malformed_lines,
        ),
        ("2023-02-29contributions.csv", 1, 500, default_header, malformed_lines),
    ]
    downloads, lines = [], []
    for download_id, (name, hour, status, header, body) in enumerate(attempts):
        downloads.append(
            (download_id, name, datetime(2024, 3, 25, hour), status, header)
        )
        lines += [(download_id, 2 * index, line) for index, line in enumerate(body)]
    rng.shuffle(lines)
    return downloads, lines + [(999, 1, b"a line of no known download")]


def _make_dirty_listing(rng: random.Random) -> list[tuple]:
    outputs = ("cumulatif", "cumulatif_circ", "transfuges_od", "transfuges_summary")
    names = [
        f"{archive_date(day)}_{output}.csv" for day in range(17) for output in outputs
    ]
    listed_names = [name if rng.random() < 0.8 else name.upper() for name in names]
    return [
        (name, datetime(2024, 3, 25))
        for name in listed_names
        if not name.startswith(str(archive_date(3)))
    ]


def _make_dirty_posts() -> list[tuple]:
    new_year = datetime(2023, 1, 1)
    posts = [
        ("0001", new_year - timedelta(microseconds=1), "deux\nlignes"),
        ("0002", new_year, None),
        ("9999999999999999999", datetime(2020, 1, 1), "😀"),
    ]
    return posts + posts[:2]


VALID_VALUES_BY_TYPE = {
    "string": [*ROSTER.names[:3], '"a, ""b"""', "\N{SYMBOL FOR UNIT SEPARATOR} "],
    "int": ["2023", '"2024"'],
    "bigint": ["0", "1", "2", "007"],
    "decimal(28,2)": [
        "100",
        "1e3",
        "1657.0800000000002",
        "-0.005",
        "2.5E-1",
        "1e-40",
        "NA",
    ],
    "double": ["0.5", "1e-4", "-1", ""],
}
DIRTY_VALUES = [
    "",
    "NA",
    '"NA"',
    " 1",
    *"+1 -1 1. .5 1e26 1e999 Inf".split(),
    "9" * 27,
    'a"b',
]


def _make_dirty_published_lines(rng: random.Random) -> list[tuple]:
    def make_line(columns: list[tuple[str, str]], day: int) -> str:
        valid_values = VALID_VALUES_BY_TYPE | {
            "date": [str(archive_date(day))] * 9 + [str(archive_date(0))]
        }
        fields = [
            rng.choice(DIRTY_VALUES if rng.random() < 0.02 else valid_values[dtype])
            for _, dtype in columns
        ]
        return ",".join(fields) + rng.choice([""] * 30 + [",", ',"open', "\r"])

    unrecognized_names = (
        "notes.txt",
        "2023-02-29_cumulatif.csv",
        "transfuges_summary.csv",
    )
    files = dict.fromkeys(unrecognized_names, ["a", ""])
    for day in range(-9, 3):
        for name, output in DATED_OUTPUTS.items():
            columns = rng.sample(list(output.columns.items()), len(output.columns))
            columns = rng.choice([columns] * 12 + [columns[1:], columns + columns[:1]])
            header = ",".join(
                rng.choice([column, f'"{column}"']) for column, _ in columns
            )
            body = [make_line(columns, day) for _ in range(rng.choice([0, 3, 8, 8]))]
            body += rng.choice([[], ["", header]])
            files[published_name(archive_date(day), name)] = [header, *body]
    lines = [(name, text) for name, texts in files.items() for text in texts]
    return rng.sample(
        [(3 * index, *line) for index, line in enumerate(lines)], len(lines)
    )
