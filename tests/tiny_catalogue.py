"""A test catalogue small enough to verify by hand. The API, names and URLs are fictional."""

import json
from datetime import date, datetime, timedelta, timezone

API = "https://api.test/v1"
CRAWL_DATE = date(2024, 5, 6)
CRAWL_START_TIME = datetime(2024, 5, 6, 22, tzinfo=timezone.utc)


def _named(*names):
    return [{"name": name} for name in names]


def creature(id, name, height, weight, types, **stats):
    return {
        "id": id,
        "name": name,
        "height": height,
        "weight": weight,
        "types": [{"type": type_ref} for type_ref in _named(*types)],
        "stats": [
            {"base_stat": value, "stat": {"name": stat}}
            for stat, value in stats.items()
        ],
    }


def _make_move(name, accuracy, *learners):
    return {
        "id": 999,
        "name": name,
        "accuracy": accuracy,
        "learned_by_creature": _named(*learners),
    }


def _make_species_group(name, *species):
    return {"name": name, "creature_species": _named(*species)}


# (resource, URL id, listing name, document). Entries without a document return HTTP 404.
API_ENTRIES = [
    (
        "creature",
        1,
        "fern",
        creature(1, "fern", 7, 69, ["moss", "venom"], vigor=45, strike=49),
    ),
    ("creature", 2, "cinder", creature(2, "cinder", 20, 85, ["ember"], vigor=39)),
    (
        "creature",
        3,
        "shift-alt",
        creature(3, "shift-alt", 20, 608, ["ember"], vigor=50),
    ),
    ("creature", 4, "blank", creature(4, "blank", 3, 10, [])),
    ("creature", 5, "lost", None),
    (
        "generation",
        1,
        "gen-i",
        _make_species_group("ignored", "fern", "cinder", "lost"),
    ),
    ("generation", 2, "gen-ii", _make_species_group("ignored", "shift", "blank")),
    ("generation", 3, "gen-iii", _make_species_group("ignored")),
    ("move", 10, "ignored", _make_move("scratch", 100, "fern", "cinder")),
    ("move", 14, "dance", _make_move("dance", None, "fern", "shift-alt")),
    ("move", 21, "slam", _make_move("slam", 75, "fern", "lost")),
    ("move", 99, "unused", _make_move("unused", 90)),
    ("habitat", 1, "ignored", _make_species_group("forest", "fern", "cinder")),
    ("habitat", 2, "rare", _make_species_group("rare", "shift")),
    ("habitat", 3, "void", _make_species_group("void")),
]

FLAT_TABLES = {
    "creature_info": [
        (1, "fern", 7, 69, "moss"),
        (1, "fern", 7, 69, "venom"),
        (2, "cinder", 20, 85, "ember"),
        (3, "shift-alt", 20, 608, "ember"),
        (4, "blank", 3, 10, None),
    ],
    "creature_generations": [
        ("gen-i", "fern"),
        ("gen-i", "cinder"),
        ("gen-i", "lost"),
        ("gen-ii", "shift"),
        ("gen-ii", "blank"),
        ("gen-iii", None),
    ],
    "creature_moves": [
        ("fern", 10, "scratch", 100.0),
        ("cinder", 10, "scratch", 100.0),
        ("fern", 14, "dance", None),
        ("shift-alt", 14, "dance", None),
        ("fern", 21, "slam", 75.0),
        ("lost", 21, "slam", 75.0),
    ],
    "creature_habitats": [("forest", "fern"), ("forest", "cinder"), ("rare", "shift")],
    "creature_base_stats": [
        (1, "fern", "vigor", 45),
        (1, "fern", "strike", 49),
        (2, "cinder", "vigor", 39),
        (3, "shift-alt", "vigor", 50),
    ],
}

EXPECTED_RESULTS = [
    ("generation", "gen-i", None, 2),
    ("generation", "gen-ii", None, 1),
    ("habitat", "forest", None, 2),
    ("type", "ember", None, 2),
    ("type", "moss", None, 1),
    ("type", "venom", None, 1),
    ("type", None, None, 1),
    ("moves", "fern", 1, 2),
    ("moves", "cinder", 2, 1),
    ("tallest", "cinder", 2, 20),
    ("tallest", "shift-alt", 3, 20),
    ("heaviest", "shift-alt", 3, 608),
]


def build_resource_url(resource: str, resource_id: int) -> str:
    return f"{API}/{resource}/{resource_id}/"


def build_mock_responses() -> dict[str, tuple[int, str]]:
    """Return mock (status, body) responses keyed by URL. Each listing has two pages."""
    responses = {
        build_resource_url(resource, resource_id): (
            (200, json.dumps(body)) if body else (404, "Not Found")
        )
        for resource, resource_id, _, body in API_ENTRIES
    }
    limits = {
        "creature": 10_000,
        "generation": 10_000,
        "move": 10_000,
        "habitat": 3_000,
    }
    for resource, limit in limits.items():
        results = [
            {"name": name, "url": build_resource_url(resource, resource_id)}
            for entry_resource, resource_id, name, _ in API_ENTRIES
            if entry_resource == resource
        ]
        first_page_url = f"{API}/{resource}?limit={limit}"
        second_page_url = f"{API}/{resource}?page=2"
        responses[first_page_url] = 200, json.dumps(
            {"results": results[:2], "next": second_page_url}
        )
        responses[second_page_url] = 200, json.dumps(
            {"results": results[2:], "previous": first_page_url}
        )
    return responses


def build_archived_responses() -> list[tuple]:
    """Return one `api_responses` row per entry, with timestamps one minute apart."""
    responses = build_mock_responses()
    return [
        (
            index,
            CRAWL_DATE,
            resource,
            name,
            url,
            *responses[url],
            CRAWL_START_TIME + timedelta(minutes=index),
            5,
        )
        for index, (resource, resource_id, name, _) in enumerate(API_ENTRIES)
        for url in [build_resource_url(resource, resource_id)]
    ]


def make_mock_transport(responses: dict, log_file=None):
    """Return a transport that serves `responses`, times out on other URLs and can log requests."""

    def transport(url, timeout):
        if log_file:
            with open(log_file, "a") as log:
                log.write(f"{url} {timeout}\n")
        if responses.get(url) is None:
            raise TimeoutError(url)
        return responses[url]

    return transport
