"""Raw test records. All people, numbers and corrupted values are synthetic."""

import random

# Twelve people who together cover every routing rule.
EXAMPLE_RECORDS = {
    "exams": [
        ("C", "52", "高雄市左營區", "1050310", "0"),
        ("D", "50", "臺南市東區", "1080105", "0"),
        ("D", "52", "臺南市東區", "1100105", "0"),
        ("D", "54", "臺南市東區", "1120105", "0"),
        ("E", "60", "台南市北區", "1040220", "0"),
        ("F", "58", "台南市北區", "1040220", "0"),
        ("G", "49", "臺南市東區", "1000301", "0"),
        ("H", "55", "臺南市龍崎區", "1030415", "0"),
        ("I", "47", "台南市北區", "1010510", "0"),
        ("I", "49", "臺南市東區大學路", "1030510", "1"),
        ("J", "51", "台南市北區", "1020601", None),
        ("K", "46", "臺南市東區", "1080701", "0"),
        ("L", "46", "臺南市東區", "1070701", "0"),
    ],
    "socio": [("D", "5", "2"), ("I", "3", "1"), ("J", "9", None)],
    "calls": [
        ("B", None, "3", "111/02/01", "2"),
        ("D", "東區", "3", "107/03/01", "3"),
        ("E", "北區", "3", "111/04/01", "10"),
        ("F", "北區", "3", "110/05/01", "5"),
        ("F", "北區", "3", "112/05/01", "2"),
        ("G", "東區", "3", "105/06/01", "12"),
        ("I", "北區", "3", "110/07/01", "4"),
        ("I", None, "1,3", "110/08/01", "8"),
        ("J", "北區", "3,4", "111", "6"),
        ("J", "北區", "3", "112/01/10", "5"),
        ("J", "北區", "4", "112/02/10", "7"),
        ("L", "東區", "3", "111/09/01", "x"),
        ("L", "東區", "1,2", "111/09/02", "1"),
        ("L", "東區", "3", "1.10E+11", "1"),
        ("L", "東區", "3", "099/09/03", "1"),
        ("L", "東區", "3", "112/09/04", None),
    ],
    "invitees": [
        (person, {"A": "V", "K": "v"}.get(person), f"name {person}", f"{number:03d}")
        for number, person in enumerate("ABCDEFGHIJKL", 1)
    ],
}

EXAMPLE_REASONS = {
    "A": "first_time",
    "B": "no_history",
    "C": "no_address",
    "D": "regular",
    "E": "unreachable",
    "F": "refused",
    "G": "scored",
    "H": "unseen_district",
    "I": "scored",
    "J": "scored",
    "K": "regular",
    "L": "scored",
}

# Values that a naive CSV writer or reader would fail to round-trip.
EDGE_CASE_TEXT = [
    None,
    "",
    " padded ",
    "007",
    "NA",
    "a,b",
    'say "hi"',
    '"',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "two\r\nlines",
    "\n\n",
    "#hash",
    "𠀀📱",
]

MISSING_VALUES = [None, "", "NA", "N/A", "NULL", "NaN"]
EDGE_CASE_NUMBERS = [
    "3.0",
    " 4 ",
    "2.7",
    "-1",
    "0",
    "+5",
    ".5",
    "1e1",
    "3d",
    "３",
    "1.10E+11",
    " ",
    "4\n",
]


def generate_messy_records(
    seed: int = 7, num_people: int = 400
) -> dict[str, list[tuple]]:
    """Generate random records with 1/6 edge-case or missing values and a hot id in 1/3 of rows."""
    rng = random.Random(seed)

    def sample_value(typical_values: list, edge_cases: list):
        return rng.choice(
            edge_cases + MISSING_VALUES if rng.random() < 1 / 6 else typical_values
        )

    def sample_id() -> str | None:
        if rng.random() < 1 / 3:
            return "X0"
        return sample_value([f"P{rng.randrange(num_people)}"], ["p1", "P1 ", " "])

    def str_range(*bounds: int) -> list[str]:
        return [str(number) for number in range(*bounds)]

    districts = ["東區", "北區", "Ｚ區", "𠀀區"]
    edge_case_addresses = [
        "高雄市左營區",
        "臺南市區",
        "700台南市東區晴光社區5號",
        "臺南市\n北區",
        "臺南市\r西區",
    ]
    edge_case_addresses += [f"臺南市遠{number}區" for number in range(6)]

    def make_exam() -> tuple:
        year = rng.choice([*range(98, 113), *range(98, 103)])
        dates = [f"{year:03d}0315", f"{year:03d}/03/15", f"{year:03d}-10-01"]
        return (
            sample_id(),
            sample_value(
                str_range(45, 60),
                [*EDGE_CASE_NUMBERS, "999", "2147483647", "-2147483648", "2147483648"],
            ),
            sample_value(
                [city + name for city in ("臺南市", "台南市") for name in districts],
                edge_case_addresses,
            ),
            sample_value(
                dates,
                ["110", "0000000", "1.10E+06", "1050315.0", "--", "不詳", "109年"],
            ),
            sample_value(str_range(3), EDGE_CASE_NUMBERS),
        )

    def make_call() -> tuple:
        year = rng.randrange(105, 113)
        return (
            sample_id(),
            sample_value(districts, [" ", "東區 ", None, None]),
            sample_value(
                ["3", "3", "3", "1,3", "4"], ["3,4", "13", "1,2", "３", "2、4"]
            ),
            sample_value(
                [f"{year}/06/15", str(year)],
                ["11103", "2022-06-15", "099/09/03", "1.10E+11", "2e9"],
            ),
            sample_value(
                [*str_range(1, 13), *["4"] * 8, "2", "8"], [*EDGE_CASE_NUMBERS, "99"]
            ),
            rng.choice(EDGE_CASE_TEXT),
        )

    def make_invitee() -> tuple:
        first_flag = sample_value([None] * 8 + ["V"], ["v", "Ｖ", "V "])
        return sample_id(), first_flag, *rng.choices(EDGE_CASE_TEXT, k=3)

    def make_socio() -> tuple:
        return (
            sample_id(),
            sample_value(str_range(1, 9), EDGE_CASE_NUMBERS),
            sample_value(str_range(5), EDGE_CASE_NUMBERS),
        )

    def make_table(make_record, size: int) -> list[tuple]:
        records = [make_record() for _ in range(size)]
        return records + rng.sample(records, size // 20)

    return {
        "exams": make_table(make_exam, 3 * num_people),
        "socio": make_table(make_socio, 2 * num_people),
        "calls": make_table(make_call, 8 * num_people),
        "invitees": make_table(make_invitee, 2 * num_people),
    }
