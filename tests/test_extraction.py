"""Tests for mention extraction and LLM jobs. All posts and model responses are synthetic."""

import io
import json

from pyspark.sql import DataFrame
from claimloom.operators.triples import find_new_entities
from claimloom.sources import web
from tests.support.rows import create_df, table, collect_sorted_rows


def _create_posts_df(*bodies: str, subreddit: str = "baking") -> DataFrame:
    rows = [
        (subreddit, f"p{n}", body, n, n, None, "en") for n, body in enumerate(bodies, 1)
    ]
    base_schema = (
        "subreddit string, id string, body string, score int, created_utc long"
    )
    return create_df(f"{base_schema}, flair string, lang string", rows)


def _create_entities_df(*names: str) -> DataFrame:
    return table("entities", [{"entity_name": name} for name in names])


def test_new_entity_gets_most_frequent_spelling_and_deterministic_id():
    spellings = [
        ("p1", "SPELT"),
        ("p1", "SPELT"),
        ("p2", " Spelt"),
        ("p3", "Spelt "),
        ("p4", " "),
    ]
    triples_df = table(
        "raw_triples", [{"post_id": p, "head_name": name} for p, name in spellings]
    )
    existing_df = table(
        "entities", [{"entity_name": " steam", "entity_type": "Method"}]
    )
    ((entity_id, *attributes),) = collect_sorted_rows(
        find_new_entities(triples_df, existing_df)
    )
    assert attributes == ["baking", "Flour", "Spelt"]
    rerun_df = find_new_entities(triples_df.filter("post_id = 'p1'"), existing_df)
    assert collect_sorted_rows(rerun_df, "entity_id") == [(entity_id,)]


def test_chat_client_sends_prompt_with_api_key_from_environment(monkeypatch):
    def fake_urlopen(request, timeout):
        prompt = json.loads(request.data)["messages"][0]["content"]
        reply = {"content": f"{prompt}, {request.get_header('Authorization')}"}
        return io.BytesIO(json.dumps({"choices": [{"message": reply}]}).encode())

    monkeypatch.setattr(web, "urlopen", fake_urlopen)
    # Dummy API key, used only in this test.
    monkeypatch.setenv(web.API_KEY_VARIABLE, "not-a-key")
    complete = web.connect_chat_endpoint(
        "https://model.example/chat/completions", "small"
    )
    assert complete("hello") == "hello, Bearer not-a-key"


def _make_sentences(heads: str, phrase: str, tails: str) -> list[str]:
    return [
        f"So, {head} {phrase} {tail}!"
        for head in heads.split()
        for tail in tails.split()
    ]
