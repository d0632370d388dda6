"""The sample tables extended with synthetic edge-case rows."""

from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from claimloom.functions.pictures import THUMBNAIL_HEADER
from tests.support.rows import (
    CREATED_UTC,
    NOON,
    make_vector_at_angle,
    fill_defaults,
    message,
    schema_json,
    make_thumbnail,
    make_invalid_vectors,
)

# Edge-case keys start here to avoid collisions with keys in the sample tables.
FIRST_EDGE_CASE_ID = 900_000_001
RYE = FIRST_EDGE_CASE_ID
STEAM = FIRST_EDGE_CASE_ID + 1
DARK_RYE = FIRST_EDGE_CASE_ID + 2

_INT_MIN = -(2**31)
_INT_MAX = 2**31 - 1
_LONG_MAX = 2**63 - 1
_IMAGE_URL = "https://pichost.example/a.png?w=1"
_EDGE_CASE_COMMUNITIES = [
    "",
    " ",
    "a/b=c",
    "Baking",
    "007",
    "çà et là",
    "__HIVE_DEFAULT_PARTITION__",
]

_POSTS = [
    {
        "id": "p1",
        "body": f"The Rye needs Steam and the dark RYE bread. ({_IMAGE_URL}).",
    },
    {
        "id": "p2",
        "body": "the rye, rye steam... Steam dark rye steam!? dark. rye",
        "url": _IMAGE_URL,
    },
    {
        "id": "p3",
        "body": "the HTTP://Forum.Example/gallery/x, https://pichost.example.evil/y and",
    },
    {
        "body": "the u/Ann and /u/bob-2,xu/no _u/no éu/yes u/u/twice u/ U/no ann ANN_ the"
    },
    {
        "body": "the\u00a0\u2003a\u0085b\x0b\x1c c \u200b[a [b](c) [](x)[d](e f) ht*tp://x and"
    },
    {
        "body": "[http:](x)//gone the \U0001f600\ufe0f a\u200db > **c** &amp; and the rest"
    },
    {"body": "the PIÙ più che ½ ٣ 漢字 cafe\u0301 and-the"},
    {"body": "the 45678"},
    {"body": "the 567890"},
    {"body": "the \U00020000\U00020000\U00020000\U00020000\U00020000"},
    {"title": "", "selftext": "", "body": ""},
    {"title": "[deleted]", "author": "[deleted]"},
    {"selftext": "[removed]", "author": ""},
    {"body": None, "author": None, "score": None},
    {"id": "tie", "score": None, "is_self": True},
    {"id": "tie", "score": 1, "is_self": False, "title": "\uffff the title"},
    {"id": "tie", "score": 1, "is_self": False, "title": "\U00020000 the title"},
    {"id": "tie", "score": 9, "ingest_ts": None},
    {"id": "tie", "created_utc": None, "ingest_ts": NOON + timedelta(days=1)},
    {"id": "", "kind": "", "ingest_source": "PRAW"},
    *[{"score": score} for score in (_INT_MIN, 0, _INT_MAX)],
    *[{"created_utc": CREATED_UTC + 3_600 + offset} for offset in (0, 1)],
    *[
        {"created_utc": timestamp, "ingest_ts": None}
        for timestamp in (1, 4_102_444_800, _LONG_MAX)
    ],
    *[{"id": "p1", "subreddit": name} for name in _EDGE_CASE_COMMUNITIES],
]

_LINES = [
    "   ",
    "\t",
    "{}",
    "null",
    '[{"id": "a"}]',
    '{"id": "a", "subreddit": "s", "created_utc": 1} trailing',
    '{"id": "a", "subreddit": "s", "created_utc": 1}{"id": "b"}',
    "{'id': 'a'}",
    ' {"id": 7, "subreddit": "", "created_utc": "-5.9", "score": "2147483647.5", "ID": null} ',
    '{"id": "a", "subreddit": "s", "created_utc": 9223372036854775808, "score": 2147483648}',
    '{"id": "a", "subreddit": "s", "created_utc": 1.7e9, "score": true, "body": "", "x": 5.0}',
    '{"id": "a", "subreddit": "s", "created_utc": "NaN", "score": [], "a.b": {"id": "\\"}"}}',
]

_MESSAGES = [
    *[
        {"msg_value": value}
        for value in (None, b"", b" ", b"{}", b"[]", b"5", b'{"id": "a"} x')
    ],
    message(id="p1", score=0, ingest_ts=NOON + timedelta(microseconds=1)),
    message(id="p2", body="[deleted]", ingest_ts=NOON - timedelta(days=1)),
    message(id="typed", created_utc="1", score=1.0, is_self="true", title={"a": [1]}),
    message(
        id="wide", score=_INT_MAX + 1, ingest_ts="2025-03-10T13:59:59.999999+02:00"
    ),
    message(id="naive", ingest_ts="2025-03-10T12:00:00"),
    message(id="wordy", ingest_ts="yesterday"),
    *[message(id="new", subreddit=name) for name in _EDGE_CASE_COMMUNITIES],
]

_SCHEMAS = [
    schema_json(),
    schema_json() + " That is all.",
    "{}",
    schema_json(
        entity_types=[{"name": None}, {"name": "Flour\n"}], relation_types=[{}]
    ),
    schema_json(
        entity_types=[
            {"name": "Flour", "definition": text} for text in ("a", None, "a")
        ]
    ),
]

_TRIPLES = [
    {},
    {
        "extractor": "teacher",
        "head_name": " rye ",
        "entity_conf": 1.0,
        "relation_conf": 0.9,
    },
    {"post_id": "p2", "extractor": "teacher", "entity_conf": None, "sentence": None},
    {"post_id": "p2", "extractor": "newcomer", "sentence": "u/Ann: not great, no way"},
    {"post_id": "p3", "tail_name": "Nobody", "sentence": "agreed, u/ann"},
    {"head_name": "  "},
    {"rel_type": None},
    {"head_type": "Method", "tail_type": "Flour"},
    *[{"schema_version": version, "post_id": "p3"} for version in (2, 3, 4, 99)],
]

_CLAIMS = [
    {"head_entity_id": RYE, "tail_entity_id": STEAM, "source_post_id": "p1", **claim}
    for claim in [
        {
            "score": _INT_MAX,
            "evidence_snippet": "never not a GREAT one, good",
            "sentiment": 0.25,
        },
        {
            "score": _INT_MAX,
            "stance": "contest",
            "evidence_snippet": "it is not true it is. True",
        },
        {
            "score": _INT_MIN,
            "stance": "contest",
            "asserter_hash": "",
            "verdicts": [None],
        },
        {
            "score": None,
            "stance": None,
            "asserter_hash": None,
            "verdicts": [True, None, False],
        },
        {"tail_entity_id": RYE, "score": None, "evidence_snippet": "", "verdicts": []},
        {
            "tail_entity_id": DARK_RYE,
            "source_post_id": "p2",
            "rel_type": "MENTIONED_IN",
        },
        {"head_entity_id": -1, "source_post_id": "", "gold_version": 9},
        {"subreddit": ""},
    ]
]

_ENTITIES = [
    {
        "entity_name": "Rye",
        "embedding": make_vector_at_angle(0),
        "clip_embedding": make_vector_at_angle(0, 512),
    },
    {
        "entity_name": "Steam",
        "entity_type": "Method",
        "embedding": make_vector_at_angle(180),
    },
    {
        "entity_name": "dark-rye",
        "embedding": make_vector_at_angle(41, length=1e30),
        "review_label": "rye",
    },
    {
        "entity_name": "rye steam",
        "embedding": make_vector_at_angle(82, length=1e-30),
        "review_label": "rye",
    },
    {"entity_name": " RYE ", "embedding": make_vector_at_angle(0), "review_label": ""},
    {"entity_name": "", "embedding": make_vector_at_angle(124)},
    {"entity_name": "?!", "subreddit": "", "embedding": make_vector_at_angle(0)},
    *[
        {"embedding": vector, "review_label": "rye"}
        for vector in make_invalid_vectors(384)
    ],
]

_FETCHES = [
    {
        "post_id": "p1",
        "url": _IMAGE_URL,
        "clip_embedding": make_vector_at_angle(73, 512),
        **fetch,
    }
    for fetch in [
        {
            "image_bytes": make_thumbnail(1),
            "review_entity_id": RYE,
            "review_correct": True,
        },
        {"image_bytes": make_thumbnail(1, brighter=9)},
        {"image_bytes": make_thumbnail(1) + b"x"},
        {"image_bytes": make_thumbnail(2), "http_status": None},
        {
            "image_bytes": THUMBNAIL_HEADER + bytes(1_024),
            "post_id": "p2",
            "clip_embedding": [],
        },
    ]
]

_EDGE_CASE_ROWS_BY_TABLE = {
    "bronze_posts": _POSTS,
    "dump_lines": [{"line": line} for line in _LINES],
    "log_messages": _MESSAGES,
    "api_listings": [
        {
            "created_utc": -1.9,
            "kind": "T1",
            "body": "dropped",
            "title": '"\\\n\u2028\U0001f600',
        },
        {"kind": "t1", "author": {"name": None, "account_id": "a"}, "body": ""},
    ],
    "domain_schemas": [
        {"schema_version": version, "schema_json": text}
        for version, text in enumerate(_SCHEMAS, 1)
    ],
    "lexicon": [
        {"term": "great", "kind": "sentiment", "lang": "it", "weight": -1},
        {"term": "l'${x}\\", "kind": "stopword", "lang": "fr"},
        {"term": "true", "kind": "support", "lang": "fr"},
    ],
    "raw_triples": _TRIPLES,
    "claims": _CLAIMS,
    "entities": _ENTITIES,
    "text_vectors": [
        *[
            {"text_id": f"p{number}", "embedding": make_vector_at_angle(170)}
            for number in range(1, 8)
        ],
        *[
            {"kind": "question", "embedding": v}
            for v in [make_vector_at_angle(0), *make_invalid_vectors(384)]
        ],
        {"kind": "question", "subreddit": "", "embedding": make_vector_at_angle(0)},
    ],
    "image_fetches": _FETCHES,
    "catalogue_labels": [
        {"item_label": label, "item_class": "Flour", "listed_for": "baking"}
        for label in ("Rye", "Rye", "rye ", "", None)
    ],
    "documents": [{"text": text, "lang": "en"} for text in (None, "", "123 !")],
}


def write_edge_case_tables(sample_dir: Path, output_dir: Path) -> None:
    """Copy the input tables from ``sample_dir`` to ``output_dir``, appending edge-case rows."""
    for name, rows in _EDGE_CASE_ROWS_BY_TABLE.items():
        sample = pq.read_table(sample_dir / f"{name}.parquet")
        edge_cases = pa.Table.from_pylist(
            fill_defaults(name, rows, FIRST_EDGE_CASE_ID), sample.schema
        )
        pq.write_table(
            pa.concat_tables([sample, edge_cases]), output_dir / f"{name}.parquet"
        )
