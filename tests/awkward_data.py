"""Small test tables with many nulls, ties, duplicates, boundary values and corrupt records.

All names, URLs and malformed bodies are synthetic.
"""

import json
from datetime import date, datetime, time, timedelta, timezone
from random import Random

from faunalake.schemas import STAT_NAMES

API_BASE_URL = "https://api.test"
CRAWL_DATES = [
    date(2024, 2, 28),
    date(2024, 3, 9),
    date(2024, 3, 10),
    date(2024, 3, 31),
]

# The last two sort in opposite orders by code point and by UTF-16 code unit.
EDGE_CASE_NAMES = [
    None,
    "",
    " ",
    "a",
    "b",
    "ab",
    "aab",
    "AB ",
    "o'k",
    "é",
    "é",
    "￮",
    "😀",
]
FORM_NAMES = [
    "mo",
    "mo-",
    "mo-ka",
    "mo-ka-x",
    "-x",
    "m_",
    "m%-x",
    "12",
    "true",
    "[x]",
    "a\nb",
]
NAMES = EDGE_CASE_NAMES + FORM_NAMES + [f"name{i}" for i in range(30)]
IDS = [None, -5, 0, 2**53 + 1, 2**63 - 1, *range(1, 40)]
TYPES = [None, "", "moss", "moss", "moss", "Moss", "tide", "ember"]
SIZES = [None, -3, 0, 1, 7, 7, 20, 240, 240, 10**12]
STATUSES = [200] * 8 + [None] * 4 + [203, 404, 503]
INVALID_VALUES = [
    None,
    "7",
    "",
    7,
    1.5,
    1e30,
    2**63,
    True,
    [],
    [1],
    [[]],
    {},
    {"name": 1},
]
NON_OBJECT_BODIES = [
    None,
    "",
    " ",
    "null",
    "[]",
    "[{}]",
    "7",
    "<html></html>",
    "{'name': 'x'}",
]

# Seconds after a crawl's 23:00 start, chosen to hit minute, gap and midnight boundaries exactly.
TIME_OFFSETS_SECONDS = [0, 0, 1, 2, 59.999999, 60, 299.999999, 300, 600, 899]
TIME_OFFSETS_SECONDS += [3599, 3600, 3600.000001, 3660, 7200]


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    """Generate rows for all eight tables, keyed by table name."""
    rng = Random(seed)
    tables = {
        "api_listings": _generate_listings(rng),
        "api_responses": _generate_responses(rng),
        **_generate_warehouse_tables(rng),
    }
    for rows in tables.values():
        rows += rng.choices(rows, k=len(rows) // 4)
        rng.shuffle(rows)
    return tables | {"lake_objects": _generate_lake_objects(rng)}


def _random_timestamp(rng: Random, crawl_date: date) -> datetime:
    start = datetime.combine(crawl_date, time(23), timezone.utc)
    return start + timedelta(seconds=rng.choice(TIME_OFFSETS_SECONDS))


def _random_members(rng: Random, make_member) -> list:
    return [
        rng.choice([make_member()] * 8 + [None, {}])
        for _ in range(rng.choice([0, 1, 2, 4]))
    ]


def _random_document(rng: Random, resource: str, resource_id: int) -> dict:
    def make_named_ref() -> dict:
        return {"name": rng.choice(NAMES)}

    def maybe_replace(default, alternatives):
        return default if rng.random() < 0.8 else rng.choice(alternatives)

    body = {
        "id": maybe_replace(resource_id, IDS[:6]),
        "name": maybe_replace(f"name{resource_id}", NAMES),
    }
    if resource == "move":
        body["accuracy"] = rng.choice([None, 0, 100, 72.5, 1e2])
        return body | {"learned_by_creature": _random_members(rng, make_named_ref)}
    if resource != "creature":
        return body | {"creature_species": _random_members(rng, make_named_ref)}
    stats = _random_members(
        rng, lambda: {"base_stat": rng.choice(SIZES), "stat": make_named_ref()}
    )
    types = _random_members(rng, lambda: {"type": {"name": rng.choice(TYPES)}})
    return body | {
        "height": maybe_replace(7, SIZES),
        "weight": maybe_replace(None, SIZES),
        "types": maybe_replace(
            [{"type": {"name": TYPES[resource_id % len(TYPES)]}}], [types]
        ),
        "stats": maybe_replace([{"base_stat": 5, "stat": {"name": "pace"}}], [stats]),
    }


def _corrupt_document(rng: Random, node) -> None:
    """Delete one randomly chosen nested value or replace it with an invalid one, in place."""
    key = rng.choice(list(node) if isinstance(node, dict) else range(len(node)))
    if isinstance(node[key], (dict, list)) and node[key] and rng.random() < 0.7:
        _corrupt_document(rng, node[key])
    elif rng.random() < 0.3:
        del node[key]
    else:
        node[key] = rng.choice(INVALID_VALUES)


def _random_body(rng: Random, document: dict, damage_rate: float) -> str | None:
    if rng.random() < damage_rate:
        _corrupt_document(rng, document)
    document[rng.choice(["ID", "extra", "a.b", ""])] = rng.choice(INVALID_VALUES)
    text = json.dumps(
        document, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
    )
    malformed = [
        text[:-1],
        text[:20],
        text + "x",
        text + text,
        f"{text},{text}",
        f"[{text}]",
    ]
    return (
        rng.choice(malformed + NON_OBJECT_BODIES)
        if rng.random() < damage_rate / 2
        else text
    )


def _random_detail_request(rng: Random) -> tuple[str, int, str]:
    resource = rng.choice(
        ["creature"] * 5 + ["move"] * 3 + ["generation", "habitat", "Move"]
    )
    resource_id = rng.choice([1] * 6 + list(range(2, 14)))
    path = rng.choice(
        [f"{resource_id}/"] * 9
        + [f"0{resource_id}/?slice=2", f"{resource_id}", "9" * 19 + "/"]
    )
    return resource, resource_id, f"{API_BASE_URL}/{resource.lower()}/{path}"


def _generate_responses(rng: Random) -> list[tuple]:
    rows = []
    for response_id in rng.sample(range(-50, 5000), 900):
        resource, resource_id, url = _random_detail_request(rng)
        crawl_date = rng.choice(CRAWL_DATES)
        name = rng.choice([f"name{resource_id}"] * 5 + EDGE_CASE_NAMES[:4])
        body = _random_body(
            rng, _random_document(rng, resource, resource_id), damage_rate=0.25
        )
        response = (
            rng.choice(STATUSES),
            body,
            _random_timestamp(rng, crawl_date),
            rng.choice(SIZES),
        )
        rows.append((response_id, crawl_date, resource, name, url, *response))
    return rows


def _generate_listings(rng: Random) -> list[tuple]:
    def make_entry() -> dict:
        return {"name": rng.choice(NAMES[:8]), "url": _random_detail_request(rng)[2]}

    ids = iter(rng.sample(range(1000), 200))
    rows = []
    for crawl_date in CRAWL_DATES[:-1]:
        for page in [*range(30), *rng.choices(range(30), k=8)]:
            bad_next_links = [None, 7, f"{API_BASE_URL}/page/{rng.randrange(page + 1)}"]
            document = {
                "count": rng.choice([12, 12, None, "12", 1.5]),
                "next": rng.choice(
                    [f"{API_BASE_URL}/page/{page + 1}"] * 15 + bad_next_links
                ),
                "previous": rng.choice(
                    [f"{API_BASE_URL}/page/{page - 1}"] * 8 + [None, 7]
                ),
                "results": _random_members(rng, make_entry)
                + _random_members(rng, make_entry),
            }
            resource = rng.choice(
                ["creature", "creature", "move", "generation", "habitat", "x"]
            )
            status = rng.choice([200] * 30 + [None, 500])
            response = (
                status,
                _random_body(rng, document, damage_rate=0.08),
                _random_timestamp(rng, crawl_date),
            )
            rows.append(
                (
                    next(ids),
                    crawl_date,
                    resource,
                    f"{API_BASE_URL}/page/{page}",
                    *response,
                )
            )
    return rows


def _generate_warehouse_tables(rng: Random) -> dict[str, list[tuple]]:
    choice = rng.choice

    def make_creature() -> tuple:
        index = rng.randrange(len(IDS))
        return IDS[index], choice(
            [NAMES[(index * 7) % len(NAMES)]] * 4 + [choice(NAMES)]
        )

    moves = []
    for index, creature_name in enumerate(NAMES):
        shared_move_ids = range(
            10 * (index % 3), 10 * (index % 3) + 4 + 2 * (index % 3)
        )
        extra_move_ids = rng.sample([*range(30), 10**17, -4], choice([0, 0, 1, 2]))
        for move_id in [
            1,
            *extra_move_ids,
            *[i for i in shared_move_ids if rng.random() < 0.9],
        ]:
            accuracy = choice([None, float("nan"), 0.0, 72.5, 100.0, 100.0])
            moves.append(
                (
                    creature_name,
                    move_id,
                    choice([f"move{move_id % 9}"] * 5 + EDGE_CASE_NAMES),
                    accuracy,
                )
            )
    stats = [
        (*creature, stat, choice([None] + [1, 2, 3, 255] * 8))
        for creature in [make_creature() for _ in range(60)]
        for stat in [*STAT_NAMES, choice([None, "Pace", "luck", "pace"])]
    ]
    return {
        "creature_info": [
            (*make_creature(), choice(SIZES), choice(SIZES), choice(TYPES))
            for _ in range(90)
        ],
        "creature_generations": [
            (choice([None, "", "i", "ii"]), choice(NAMES)) for _ in range(35)
        ],
        "creature_habitats": [
            (choice([None, "cave", "sea"]), choice(NAMES)) for _ in range(35)
        ],
        "creature_moves": moves,
        "creature_base_stats": stats,
    }


def _generate_lake_objects(rng: Random) -> list[tuple]:
    prefixes = ["", "/", "a.b/", "a b/c/", "a b//", "DATA/", "x\n/"]
    names = [
        "creature_info",
        "creature_moves",
        "Creature_info",
        "creature_habitats",
        "",
        ".crc",
    ]
    suffixes = ["", ".snappy.parquet", ".parquet/", " .parquet"]
    now = datetime(2024, 3, 10, 12, tzinfo=timezone.utc)
    return [
        (
            version_id,
            "".join(map(rng.choice, (prefixes, names, suffixes))),
            rng.choice([None, 0, 99]),
            now
            - timedelta(
                seconds=rng.choice([0, 21_600, 21_600.9, 21_601, 21_601, 10**6])
            ),
        )
        for version_id in rng.sample(range(1000), 120)
    ]
