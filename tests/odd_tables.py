"""Small synthetic input tables with nulls, duplicates, ties, edge-case strings and skewed keys."""

import math
import random
from datetime import date, datetime, timedelta

# Synthetic edge-case strings. The last two sort differently by code point and by UTF-16 code unit.
EDGE_CASE_STRINGS = [
    "",
    " ",
    " padded ",
    'say "hi", twice',
    "two\nlines",
    "cr\r\nlf",
    "back\\slash\\",
    "#hash",
    "\uff21",
    "\U0001f35d",
]
LARGE_ID = 2**62
FIRST_FRIDAY = date(2023, 2, 3)


def _maybe_null(rng: random.Random, value: object, null_rate: float = 0.03) -> object:
    return None if rng.random() < null_rate else value


def _generate_invoice_lines(rng: random.Random) -> list[tuple]:
    rows = []
    for invoice in range(330):
        customer_id = 7 if rng.random() < 1 / 3 else LARGE_ID + rng.randrange(73)
        invoice_time = datetime(2024, 1, 1, 23, 58) + timedelta(
            days=7 * rng.randrange(110), microseconds=invoice
        )
        for _ in range(rng.randint(1, 3)):
            line = (
                str(invoice % 320),
                f"G{rng.randrange(9)}",
                _maybe_null(rng, rng.choice(EDGE_CASE_STRINGS)),
                _maybe_null(
                    rng, rng.choice([-2, 0, 1, 1, 1, 2, 2, 2, 3, 22, 24, 25, 26])
                ),
                _maybe_null(rng, invoice_time + timedelta(minutes=rng.randrange(4))),
                _maybe_null(
                    rng,
                    rng.choice(
                        [-1.0, 0.0, 0.1, 2.5, 2.5, 2.5, 10.0, 10.0, 99.99, 250.0]
                    ),
                ),
                _maybe_null(rng, customer_id),
                "Nowhere",
            )
            rows += [line] * rng.choice([1, 1, 1, 2])
    return rows


def _generate_subscribers(rng: random.Random) -> list[tuple]:
    rows = [(None, "training", *[None] * 11)]
    for i in range(420):
        calls = rng.randrange(4)
        tenure = rng.choice([1, 5, 5, 5, 6, 12, 13, 24, 30, 31, 61])
        values = (
            rng.choice([20, 60]),
            rng.choice(["Female", "Male", "male ", ""]),
            tenure,
            9,
            3 * calls,
            10 * rng.randrange(3),
            rng.choice(["Basic", *EDGE_CASE_STRINGS[-2:]]),
            rng.choice(["Monthly", "Annual, paid"]),
            rng.choice([100.0, 450.5, 900.0]),
            rng.choice([1, 15, 30]),
            int(rng.random() < 0.15 + 0.2 * calls),
        )
        split = "training" if i % 2 else "testing"
        rows.append(
            (
                LARGE_ID + i // 2,
                split,
                *(_maybe_null(rng, value, 0.005) for value in values),
            )
        )
    return rows


def _generate_movies(rng: random.Random) -> list[tuple]:
    edge_case_genres = [
        None,
        "",
        "(no genres listed)",
        "Sci-Fi|Drama",
        "drama",
        "Comedy|Drama|Comedy",
        "Drama|Comedy ",
        "Éclair|X",
    ]
    rows = []
    for i in range(70):
        sampled_genres = "|".join(
            rng.sample(
                ["Action", "Comedy", "Drama", "Horror", "Film-Noir"], rng.randint(1, 3)
            )
        )
        genres = rng.choice(["Drama", rng.choice(edge_case_genres), sampled_genres])
        rows.append(
            (LARGE_ID - 3 * i, f"{rng.choice(EDGE_CASE_STRINGS)}{i % 25}", genres)
        )
    return rows


def _generate_ratings(rng: random.Random) -> list[tuple]:
    rows = [(LARGE_ID + 999, LARGE_ID - 3 * 69, 4.0, None)]
    for _ in range(700):
        user_id = 1 if rng.random() < 0.15 else LARGE_ID + rng.randrange(110)
        movie_id = (
            LARGE_ID if rng.random() < 1 / 3 else LARGE_ID - 3 * rng.randrange(-2, 66)
        )
        rows.append(
            (
                user_id,
                movie_id,
                _maybe_null(
                    rng,
                    rng.choice([-1.0, 0.5, 2.0, 3.0, 4.0, 4.0, 4.0, 5.0, 5.0, 10.0]),
                ),
                None,
            )
        )
    return rows + [(user_id, LARGE_ID, 5.0, None) for user_id in range(10, 50)]


def _generate_basket_lines(rng: random.Random) -> list[tuple]:
    items = ["milk", "Milk", "bread", "soda", *EDGE_CASE_STRINGS]
    rows = [(1, "31-01-2024", rng.choice(items)) for _ in range(300)] + [
        (13, "1-01-2024", "milk")
    ]
    for member_id in range(2, 1300):
        for item in rng.choices(items, range(len(items), 0, -1), k=rng.randint(1, 3)):
            rows.append(
                (
                    _maybe_null(rng, member_id),
                    _maybe_null(rng, "01-02-2024"),
                    _maybe_null(rng, item),
                )
            )
    return rows + [(2, "02-02-2024", "caviar")]


def _generate_shopper_profiles(rng: random.Random) -> list[tuple]:
    rows = [(1, 900_000.0, 120, 0, 50.0, 1, 0, 19)]
    for i in range(360):
        segment = i % 4
        values = (
            round(rng.gauss(30_000 + 20_000 * segment, 4_000)) + 0.0,
            round(rng.gauss(30 + 25 * (segment % 2), 4)),
            1,
            round(rng.gauss(300 + 600 * (segment // 2), 90)) + 0.0,
            rng.randint(2, 5) + 6 * segment,
            int(segment == 3),
            rng.randint(1, 4) + 5 * (segment == 1),
        )
        if i % 3 == 0:
            values = (30_000.0, 30, 1, 300.0, 3, 0, 2)
        rows.append(
            (LARGE_ID + i, *(_maybe_null(rng, value, 0.005) for value in values))
        )
    return rows


# Store ID -> (weeks, weekly sales function). Includes a constant series, a linear trend and one with trailing zeros.
_STORE_SALES_PATTERNS = {
    1: (
        range(150),
        lambda week: 1000 + 2 * week + 300 * math.sin(2 * math.pi * week / 52),
    ),
    2: (
        [week for week in range(150) if not 60 <= week < 64],
        lambda week: 400 + week * 7 % 23,
    ),
    3: (range(20, 150), lambda week: 0 if week >= 105 else 50 + week * 5 % 11),
    4: (range(150), lambda week: 70),
    5: (range(30), lambda week: 10 * week),
    6: ([149], lambda week: -5),
    LARGE_ID: (range(40, 120), lambda week: week * 13 % 17 - 3),
}


def _generate_dept_weeks(rng: random.Random) -> list[tuple]:
    rows = [
        (
            store_id,
            1,
            FIRST_FRIDAY + timedelta(weeks=week),
            round(sales_fn(week) + 0.0, 2),
        )
        for store_id, (weeks, sales_fn) in _STORE_SALES_PATTERNS.items()
        for week in weeks
    ]
    for dept_id in (2, 3, 4):
        weeks = rng.sample(range(150), 100)
        rows += [
            (
                1,
                dept_id,
                FIRST_FRIDAY + timedelta(weeks=week),
                _maybe_null(rng, rng.randint(-500, 9000) / 100),
            )
            for week in weeks
        ]
    return rows + rng.choices(rows, k=40) + [rows[0]] * 300


def _generate_store_weeks(rng: random.Random) -> list[tuple]:
    rows = []
    for store_id in (1, 2, 4, 99):
        for week in rng.sample(range(163), 150):
            markdown = 0.0 if store_id < 4 and week > 50 * store_id else None
            cpi = rng.choice([None, 0.0, *[round(200 + store_id + week / 10, 2)] * 12])
            holiday = f"Feast {store_id}" if week % 52 == 46 or week == 120 else None
            rows.append(
                (
                    store_id,
                    FIRST_FRIDAY + timedelta(weeks=week),
                    _maybe_null(rng, 50.0),
                    3.0,
                    None,
                    None,
                    markdown,
                    None,
                    None,
                    cpi,
                    6.0,
                    holiday,
                )
            )
    return rows


def _generate_photo_detections(rng: random.Random) -> list[tuple]:
    def generate_detection() -> dict | None:
        x, y, width, height = (
            rng.choice(values)
            for values in (
                [0, 2, 5, -7],
                [0, 3],
                [10, 12, 16, 20, 0, -10],
                [10, 14, 17],
            )
        )
        box = [x + 0.0, y + 0.0, x + width + 0.0, y + height + 0.0]
        detection = {
            "class_id": _maybe_null(rng, rng.randrange(3), 0.2),
            "label": _maybe_null(
                rng,
                rng.choice(
                    ["spaghetti_bolo", "spaghetti_bolo", "bowl", "Spaghetti", "cake"]
                ),
            ),
            "confidence": _maybe_null(
                rng, rng.choice([0.05, 0.25, 0.285, 0.5, 0.5, 0.995, 1.0])
            ),
            "box": rng.choice([None, box[:3], [None, *box[1:]], *[box] * 25]),
        }
        return _maybe_null(rng, detection, 0.01)

    rows = []
    for i in range(16):
        folder = "everyday" if i % 4 == 3 else "spaghetti"
        name = ["a_b.c", "é (2)", "deep/x"][i % 3]
        image_path = f"{folder}/{name}_{i}.JPG"
        for model in rng.sample(
            ["pretrained", "fine_tuned", "hand_drawn"],
            rng.choice([2, 3, 3]) if i else 3,
        ):
            detections = [
                generate_detection() for _ in range(rng.randrange(6) if i else 60)
            ]
            rows.append(
                (
                    image_path,
                    model,
                    rng.choice([None, 0, 200, 200, 200]),
                    100,
                    _maybe_null(rng, detections, 0.1 * bool(i)),
                )
            )
    return rows


# Synthetic files that are deliberately malformed.
_DETECTOR_FILES = [
    (
        1,
        "training/results.csv",
        "  epoch, metrics/mAP50(B),time,val/box_loss\r\n"
        "1,0.5,3,nan\r\n2,0.95,4,\r\n2,0.8,4,1e-1\r\n3,0.9,5,inf\r\n4,0.",
    ),
    (
        2,
        "training/results.csv",
        "metrics/recall(B),epoch\n0.1,1\n0.2,x\n0.3,2.5\n1.0d,3\n\n-.5,4\n",
    ),
    (3, "training/results.csv", None),
    (4, "training/results.csv", "time\n1\n"),
    (
        1,
        "CREDITS.md",
        "| File | Original | Author | License |\r\n|---|---|---|---|\r\n"
        " | `a.jpg` | [A](x_(2)) |  | free |\t\r\n| `b` | 1 | 2 | 3 | 4 |",
    ),
    (2, "CREDITS.md", "\n``c``|o|a|l\n``c``|o|a|l\n|| `d` | o | a ||"),
    (3, "CREDITS.md", None),
]


def _generate_ledger(rng: random.Random) -> list[tuple]:
    return [
        (
            LARGE_ID + 2 * i,
            _maybe_null(rng, rng.choice(EDGE_CASE_STRINGS)),
            (
                rng.choice(["North", "North", "north", "North ", "South", None])
                if i
                else "Unpaid"
            ),
            rng.randint(1, 3),
            (
                _maybe_null(rng, rng.choice([0.0, 250.0, 300.0, 300.0, 499.99]))
                if i
                else None
            ),
            _maybe_null(
                rng, datetime(rng.choice([2024, 2025]), 12, 31, rng.choice([0, 23]))
            ),
        )
        for i in range(120)
    ]


def generate_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(5)
    return {
        "invoice_lines": _generate_invoice_lines(rng),
        "subscribers": _generate_subscribers(rng),
        "movies": _generate_movies(rng),
        "ratings": _generate_ratings(rng),
        "basket_lines": _generate_basket_lines(rng),
        "shopper_profiles": _generate_shopper_profiles(rng),
        "stores": [(1, "A", 1000), (2, None, 500), (3, "B", None), (77, "C", 1)],
        "dept_weeks": _generate_dept_weeks(rng),
        "store_weeks": _generate_store_weeks(rng),
        "photo_detections": _generate_photo_detections(rng),
        "detector_files": _DETECTOR_FILES,
        "ledger": _generate_ledger(rng),
        "embeddings": [
            (1, [1.0, 2.0, 6.0]),
            (2, None),
            (3, []),
            (4, [None, math.nan, math.inf, -3.0]),
            (5, [-math.inf]),
        ],
        "pages": [
            (1, "https://A.example/x://y", "é"),
            (2, "http://a.example?q", None),
            (3, None, "abc"),
            (4, "a.example", ""),
            (5, "x:///", "z"),
        ],
    }
