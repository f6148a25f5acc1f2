"""Tests for lossless parsing, and for parser correctness and performance on adversarial input."""

import json
import random
import re
import time
from decimal import Decimal

from pyspark.sql import functions as F

from feedlake.feeds import GITHUB
from feedlake.functions.text import clean_html
from feedlake.operators.search import explode_facet_values
from feedlake.plans.events.queries import daily_repo_activity, payload_path_profile
from feedlake.plans.ingestion.queries import (
    arxiv_collect,
    github_collect,
    reject_invalid,
)
from feedlake.plans.inputs import AS_OF
from feedlake.streaming.deployment import Deployment
from tests.support import (
    evaluate,
    write_input_file,
    add_write_log_columns,
    get_query_plan,
    create_df,
    collect_sorted_tuples,
)


def make_event_json(payload: str) -> str:
    return (
        '{"id": 1, "type": "T", "repo": {"name": "r"}, "actor": {"login": "u"}, '
        f'"created_at": "2024-01-30T00:00:00Z", "payload": {payload}}}'
    )


def write_response_bodies(data_dir, feed: str, *bodies: str) -> str:
    rows = [
        dict(response_id=n, feed=feed, status=200, body=body)
        for n, body in enumerate(bodies)
    ]
    write_input_file(data_dir, "api_responses", rows)
    return str(data_dir)


def make_nested_json(depth: int) -> str:
    return '{"a":[' * (depth // 2) + '"]}"' + "]}" * (depth // 2)


def test_ingestion_preserves_numeric_literals(spark, tmp_path):
    numbers = f"12345678901234567.89,1e400,-1E-400,1.50,-0.0,{'9' * 60},0.{'1' * 50},7"
    payload = f'{{"n":[{numbers}],"text":"1.0, 1e5 \\"[2.50\\\\"}}'
    data_dir = write_response_bodies(
        tmp_path, "github", f"[{make_event_json(payload)}]"
    )
    assert collect_sorted_tuples(github_collect(spark, data_dir), "payload") == [
        (payload,)
    ]
    deployment = Deployment(spark, str(tmp_path / "lake"), as_of=AS_OF)
    deployment.ingest(data_dir, [GITHUB])
    [(stored,)] = collect_sorted_tuples(deployment.tiers(GITHUB).cold.read(), "payload")
    assert stored == payload and json.loads(stored, parse_float=Decimal)["n"][
        1
    ] == Decimal("1e400")


def test_rejects_trailing_text_and_excessive_nesting_with_distinct_reasons(
    spark, tmp_path
):
    crafted_body = f'[{make_event_json("1")}],"end of text"] <html>'
    bodies = (
        crafted_body,
        f"[{make_event_json(make_nested_json(20_000))}]",
        f"[{make_event_json(make_nested_json(20_000))}",
        "[{1.0: 2}]",
    )
    rejects_df = reject_invalid(
        spark, write_response_bodies(tmp_path, "github", *bodies)
    )
    reasons = [
        reason
        for _, reason in collect_sorted_tuples(rejects_df, "response_id", "reason")
    ]
    assert reasons == ["bad_body", "too_deep", "bad_body", "bad_body"]


def test_counts_commits_when_sibling_fields_exceed_nesting_limit(spark, tmp_path):
    payload = f'{{"x": {make_nested_json(1100)}, "commits": [{{}}], "y": {make_nested_json(20_000)}}}'
    write_input_file(
        tmp_path,
        "github_events",
        add_write_log_columns([{"event_id": "1", "payload": payload}]),
    )
    assert collect_sorted_tuples(
        daily_repo_activity(spark, str(tmp_path)), "n_commits"
    ) == [(1,)]


def test_path_profile_handles_deep_nesting_without_python_udfs(spark, tmp_path):
    write_input_file(
        tmp_path,
        "github_events",
        add_write_log_columns([{"event_id": "1", "payload": make_nested_json(30)}]),
    )
    profile_df = payload_path_profile(spark, str(tmp_path))
    assert "Python" not in get_query_plan(profile_df) and profile_df.count() == 30
    assert collect_sorted_tuples(profile_df.filter("json_type = 'string'"), "path") == [
        (".".join(["a[]"] * 15),)
    ]


def test_facet_path_extracts_strings_integers_and_booleans_from_nested_arrays(spark):
    values = f'7, "7", true, 7.5, 8.0, 9e0, null, {{}}, [["x],[y"], []], {"9" * 50}'
    payload = f'{{"a": [[{{"b": [{values}]}}], 3, {{"b": "z", "c": ["no"], "d": []}}]}}'
    df = create_df(
        spark, "payload string", [(payload,), (None,), ('{"a": {"b": "cut"',)]
    )
    actual = collect_sorted_tuples(explode_facet_values(df, ["payload.a.b"]), "value")
    assert actual == [("7",), ("9" * 50,), ("true",), ("x],[y",), ("z",)]


def test_xml_elements_match_feed_namespace_regardless_of_prefix(spark, tmp_path):
    body = (
        '<feed xmlns="urn:atom?v=1" xmlns:other="urn:other"><entry><id>/abs/1</id>'
        "<published>2024-01-01T00:00:00Z</published><other:summary>no</other:summary>"
        '<a:title xmlns:a="urn:atom?v=1">P</a:title></entry></feed>'
    )
    papers_df = arxiv_collect(spark, write_response_bodies(tmp_path, "arxiv", body))
    assert collect_sorted_tuples(papers_df, "title", "abstract") == [("P", None)]


def test_clean_html_matches_regex_reference(spark):
    def clean_with_regex(html: str) -> str:
        non_content_pattern = (
            r"(?is)<!--.*?-->|<(script|style)(?=[\s/>])[^>]*>.*?</\1\s*>"
        )
        return " ".join(
            re.sub(
                "<[A-Za-z/!][^>]*>", " ", re.sub(non_content_pattern, " ", html)
            ).split()
        )

    rng = random.Random(0)
    fragments = [
        "<!--",
        "-->",
        "<script",
        "</SCRIPT >",
        "<style",
        "</style>",
        "<b",
        *"<> x",
    ]
    texts = ["".join(rng.choices(fragments, k=14)) for _ in range(3000)]
    assert evaluate(spark, clean_html("value"), "string", texts) == list(
        map(clean_with_regex, texts)
    )


def test_clean_html_handles_large_unclosed_markup_within_time_limit(spark):
    texts = [
        opening * 150_000 + "." for opening in ("a<b ", "<!-- ", "<script ", "<style/")
    ]
    unbalanced_scripts = ["<script " * 150_000 + "</script>.", "<script>x" * 100_000]
    start_time = time.monotonic()
    lengths = evaluate(
        spark, F.length(clean_html("value")), "string", texts + unbalanced_scripts
    )
    assert lengths == [*map(len, texts), 1, 199_999]
    assert time.monotonic() - start_time < 20
