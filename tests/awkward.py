"""Small synthetic tables that cover edge cases, including malformed JSON lines."""

import json
import random

LARGE_ID = 2**35
SECONDS_PER_DAY = 86_400

_random = random.Random(7)
_choice = _random.choice

USER_KEYS = [
    "",
    "u",
    "U",
    "u ",
    "\u00fc",
    "u\u0308",
    "\uffee",
    "😀",
    "007",
    "7",
    "true",
    "{u}",
    "a'b",
]
ITEM_KEYS = ["", "p", "P", "0012", "12", "é", "[p]", "u"]
VOTES = [
    None,
    "",
    "3",
    "1,234",
    " 7 ",
    "+4",
    "-2",
    "007",
    "2.5",
    "1 234",
    "n/a",
    "2147483647",
    "2147483648",
    "٣",
]
TEXTS = [
    None,
    "",
    " ",
    "\t\n",
    "Good",
    "good  GOOD good. ",
    " lead",
    "a\u00a0b",
    "x\x0by\x0cz\r\n",
    "İ É e\u0301 😀",
]
TIMESTAMPS = [
    None,
    0,
    -SECONDS_PER_DAY,
    30 * SECONDS_PER_DAY - 1,
    30 * SECONDS_PER_DAY,
    15_000 * SECONDS_PER_DAY,
    15_001 * SECONDS_PER_DAY,
    15_000_000 * SECONDS_PER_DAY,
]
RATING_VALUES = [0.0, 0.5, 1.0, 3.0, 4.0, 5.0, 5.0]
VERIFIED_FLAGS = [True, True, True, None, False]


def _make_review(user: str | None, item: str | None) -> tuple:
    return (
        user,
        item,
        _choice([*RATING_VALUES, -1.0, None]),
        _choice(TIMESTAMPS),
        _choice(VERIFIED_FLAGS),
        _choice(VOTES),
        _choice(TEXTS),
        _choice(TEXTS),
    )


def _make_reviews(count: int) -> list[tuple]:
    rows = [
        _make_review(_choice([*USER_KEYS, None]), _choice([*ITEM_KEYS, None]))
        for _ in range(count)
    ]
    # The 2-core filter removes one edge from each end of this path per half iteration, so it needs over ten iterations.
    path_rows = [
        (f"c{n // 2}", f"d{(n + 1) // 2}", 4.0, SECONDS_PER_DAY, True, None, None, None)
        for n in range(60)
    ]
    return (
        rows
        + rows[:15]
        + path_rows
        + [("u", "p", 5.0, SECONDS_PER_DAY, True, "1", "copy", None)] * (count // 2)
    )


def _to_json_line(review: tuple) -> str:
    field_names = (
        "reviewerID",
        "asin",
        "overall",
        "unixReviewTime",
        "verified",
        "vote",
        "reviewText",
        "summary",
    )
    fields = [
        (name, value)
        for name, value in zip(field_names, review)
        if value is not None or _random.random() < 0.5
    ]
    _random.shuffle(fields)
    return json.dumps(dict(fields), ensure_ascii=_random.random() < 0.5)


_VALID_JSON_FIELDS = '"reviewerID": "u", "asin": "p", "overall": 4'
EDGE_CASE_LINES = [
    "",
    " \t ",
    "plain text",
    "null",
    "404",
    '"text"',
    "{}",
    f"[{{{_VALID_JSON_FIELDS}}}]",
    f"{{{_VALID_JSON_FIELDS}",
    f'{{{_VALID_JSON_FIELDS}, "style": {{"asin": "x"}}',
    f"{{{_VALID_JSON_FIELDS}}} trailing",
    f"{{{_VALID_JSON_FIELDS}}}}}",
    f"{{{_VALID_JSON_FIELDS}}}{{{_VALID_JSON_FIELDS}}}",
    f"{{{_VALID_JSON_FIELDS}}}, {{{_VALID_JSON_FIELDS}}}",
    "{'reviewerID': 'u', 'asin': 'p', 'overall': 4}",
    f'{{{_VALID_JSON_FIELDS}, "summary": "bad \\q escape"}}',
    f" \t{{{_VALID_JSON_FIELDS}}} ",
    f'{{"style": {{"asin": "x", "overall": 1}}, {_VALID_JSON_FIELDS}, "image": ["a", {{"b": 1}}], "only_null": null}}',
    f'{{"unixReviewTime": "unknown", "verified": 1, "vote": 12, {_VALID_JSON_FIELDS}}}',
    f'{{"unixReviewTime": 1.5, "verified": "false", "vote": 12.0, {_VALID_JSON_FIELDS}, "a.b": 1, "": 2, "q\\"": "\\\\"}}',
    f'{{"unixReviewTime": [1], "verified": {{"a": false}}, "vote": true, {_VALID_JSON_FIELDS}, "summary": {{}}, "reviewText": [1]}}',
    f'{{{_VALID_JSON_FIELDS}, "summary": "true", "reviewText": "[1]", "vote": 2.5, "unixReviewTime": 9223372036854775808}}',
    '{"reviewerID": 7, "asin": 12, "overall": 4e0}',
    '{"reviewerID": "new", "asin": "newer", "overall": 3}',
    '{"reviewerID": true, "asin": "p", "overall": 4}',
    '{"reviewerID": "u", "asin": {"id": "p"}, "overall": 4}',
    '{"reviewerID": "u", "asin": "p", "overall": "4"}',
    '{"reviewerID": "u", "asin": "p", "overall": "NaN"}',
    '{"overall": {"stars": 4}, "reviewerID": "u", "asin": "p"}',
    '{"ReviewerID": "u", "asin": "p", "overall": 4}',
    '{"reviewerID": "u", "style": {"asin": "p"}, "overall": 4}',
]


def _make_rating(user: int, item: int) -> tuple:
    votes = _choice([0, 0, 0, 3, 2**31 - 1])
    return (
        user,
        item,
        _choice(RATING_VALUES),
        _choice(TIMESTAMPS),
        _choice(VERIFIED_FLAGS),
        votes,
        _choice(TEXTS),
        _choice(TEXTS),
    )


USER_IDS = [*range(10), *range(11, 20), LARGE_ID, LARGE_ID + 1]
ITEM_IDS = [*range(14), LARGE_ID, LARGE_ID + 5]

_train = [_make_rating(_choice(USER_IDS), _choice(ITEM_IDS)) for _ in range(90)]
_train += _train[:10] + [(3, 3, 5.0, SECONDS_PER_DAY, True, 0, "copy", None)] * 60
# More users share the same single rating than the per-vertex top-k limit, which forces pruning to break ties.
_train += [(100 + n, 0, 4.0, SECONDS_PER_DAY, None, 0, None, None) for n in range(130)]
_train += [
    (50, 40, 0.0, None, None, 0, None, None),
    (51, 41, 3.0, None, None, 0, " ", None),
    (52, 1, 0.0, SECONDS_PER_DAY, False, 0, "only zero ratings", ""),
    (53, 42, 2.0, SECONDS_PER_DAY, True, 0, "\uffee", None),
    (53, 42, 2.0, SECONDS_PER_DAY, True, 0, "😀", None),
    *((54, item, 1.0, None, True, 1, "has rated them all", None) for item in ITEM_IDS),
]

_test = [
    _make_rating(_choice([*USER_IDS, 50, 51, 52, 54]), _choice([*ITEM_IDS, 99]))
    for _ in range(60)
]
_test += _test[:8] + [_make_rating(100 + n, _choice(ITEM_IDS)) for n in range(125)]
# Cold-start users whose IDs collide with item vertex IDs in the training graph.
_test += [_make_rating(LARGE_ID + 2, 1), _make_rating(LARGE_ID + 3, 99)]

_pairs = {
    (_choice([*USER_IDS, 50, 52, 77, 100]), _choice([*ITEM_IDS, 40, 41, 98]))
    for _ in range(200)
}

_edges = [
    (
        _random.randrange(34),
        _random.randrange(34),
        _choice([None, 0.0, 0.125, 0.25, 0.3]),
    )
    for _ in range(150)
]
_vectors = [
    None,
    [0.0] * 64,
    *([_choice([-1.0, -0.5, 0.0, 0.25, 1.0]) for _ in range(64)] for _ in range(14)),
]

EDGE_CASE_TABLES = {
    "reviews": _make_reviews(160),
    "review_lines": [
        (n, f"f{n % 3}.json", line)
        for n, line in enumerate(
            [*map(_to_json_line, _make_reviews(200)), *EDGE_CASE_LINES]
        )
    ],
    "interactions": _train,
    "holdout": _test,
    "scored_pairs": [
        (user, item, _choice([None, -1.0, 0.0, 0.5, 0.5, 2.0]))
        for user, item in sorted(_pairs)
    ],
    "graph_vertices": [
        (n, "user" if n < 10 else "item")
        for n in (*range(1, 31), 40, 41)
        if n not in (5, 20)
    ],
    "graph_edges": [*_edges, *_edges[:10], (1, 1, 0.25), (1, 12, 0.5), (41, 2, 1.0)],
    "vertex_vectors": [(n, _choice(_vectors)) for n in range(42) if n not in (3, 15)],
}
