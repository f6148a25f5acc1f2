"""Tests for ingesting raw API responses into topics. All responses, including malformed ones, are synthetic."""

import hashlib
import json
import re
from collections import Counter
from datetime import UTC, datetime
from xml.etree import ElementTree

from feedlake.feeds import ARXIV, GITHUB, NEWS
from feedlake.plans.ingestion import queries as ingestion
from feedlake.sources.news import NewsProvider, epoch_seconds
from feedlake.streaming.deployment import Deployment
from tests.support import (
    START,
    sort_rows,
    write_input_file,
    collect_dicts,
    sample_data_dir,
    sample_table,
    collect_sorted_tuples,
)

TIME = "2024-01-05T01:02:03Z"
EVENT = {
    "id": "1",
    "type": "PushEvent",
    "repo": {"name": "org/app"},
    "actor": {"login": "sam"},
    "payload": {"z": 1, "a": [None]},
    "created_at": TIME,
}
ARTICLE = {
    "title": "T",
    "content": "C",
    "source": {"name": "Daily"},
    "author": None,
    "url": "https://news.example/a",
    "publishedAt": TIME,
}
ARTICLE_ID = hashlib.sha256(f"https://news.example/a{TIME}".encode()).hexdigest()


def write_api_responses(data_dir, feed, *bodies, status=200, first_id=1):
    rows = [
        {
            "response_id": response_id,
            "body": body if isinstance(body, str | None) else json.dumps(body),
        }
        for response_id, body in enumerate(bodies, first_id)
    ]
    common_fields = {
        "feed": feed,
        "request": "science",
        "status": status,
        "fetched_at": START,
    }
    write_input_file(data_dir, "api_responses", [common_fields | row for row in rows])


def drop_key(record, key):
    return {name: value for name, value in record.items() if name != key}


def parse_expected_papers(body):
    """Yield the expected paper rows for a response, using ElementTree as the reference parser."""

    def get_text(element, tag):
        return (element.findtext(f"{{*}}{tag}") or "").strip(" \t\r\n") or None

    try:
        feed = ElementTree.fromstring(body or "")
    except ElementTree.ParseError:
        return
    for entry in (
        feed.findall("{*}entry") if feed.tag.rpartition("}")[2] == "feed" else ()
    ):
        try:
            published = datetime.strptime(
                get_text(entry, "published") or "", "%Y-%m-%dT%H:%M:%SZ"
            )
        except ValueError:
            continue
        if paper_id := re.sub(
            r"v\d+$", "", (get_text(entry, "id") or "").rpartition("/abs/")[2]
        ):
            author_names = [
                get_text(author, "name") for author in entry.findall("{*}author")
            ]
            category = entry.find("{*}primary_category")
            yield (
                *(
                    paper_id,
                    get_text(entry, "title"),
                    get_text(entry, "summary"),
                    list(filter(None, author_names)),
                ),
                None if category is None else category.get("term") or None,
                *(
                    published.replace(tzinfo=UTC),
                    published.year,
                    published.month,
                    published.day,
                ),
            )


def test_arxiv_papers_match_reference_xml_parser(spark):
    responses = sample_table("sf0.1", "api_responses").to_pylist()
    bodies = [
        r["body"]
        for r in responses
        if r["feed"] == "arxiv" and (r["status"] or 400) < 400
    ]
    expected = sort_rows(
        paper for body in bodies for paper in parse_expected_papers(body)
    )
    assert len(expected) > 500
    assert (
        collect_sorted_tuples(ingestion.arxiv_collect(spark, sample_data_dir("sf0.1")))
        == expected
    )


def test_edge_case_atom_responses_are_parsed_or_quarantined(spark, tmp_path):
    def make_entry(
        inner_xml="", url="http://papers.example/abs/2401.00001v2", published=TIME
    ):
        return f"<entry><id>{url}</id><published>{published}</published>{inner_xml}</entry>"

    def make_feed(*entries):
        return f'<feed xmlns="urn:a" xmlns:arxiv="urn:b"><title>t</title>{"".join(entries)}</feed>'

    bodies = [
        make_feed(
            make_entry(
                '<title type="html"> A &amp;\n B </title><summary>x<![CDATA[<y>]]></summary>'
            )
        ),
        make_feed(
            make_entry(
                "<author><name> </name></author><author/><author><name>Li</name></author>"
            )
        ),
        make_feed(
            make_entry(
                '<category term="a"/><arxiv:primary_category term="cs.DB"/><summary/>'
            )
        ),
        make_feed(
            make_entry(
                '<p:primary_category xmlns:p="urn:b" term="cs.DB"/><title>null</title>'
            )
        ),
        make_feed(
            "<entry/>",
            make_entry(published="2024-02-30T00:00:00Z"),
            make_entry(url="hep/001v1"),
        ),
        '<?xml version="1.0" encoding="UTF-8"?>\n<!-- c -->'
        + make_feed(make_entry())
        + "\n",
        re.sub("<(/?)", r"<\1a:", make_feed(make_entry("<title>T</title>"))).replace(
            "xmlns=", "xmlns:a="
        ),
        make_feed(),
        make_feed(make_entry())[:-3],
        make_feed(make_entry()) + "junk",
        f"<html>{make_entry()}</html>",
        "",
        None,
    ]
    write_api_responses(tmp_path, "arxiv", *bodies)
    papers_df = ingestion.arxiv_collect(spark, str(tmp_path), root=str(tmp_path))
    assert collect_sorted_tuples(papers_df) == sort_rows(
        paper for body in bodies for paper in parse_expected_papers(body)
    )
    rejected_df = Deployment(spark, str(tmp_path)).quarantine(ARXIV, "collector").read()
    reason_counts = Counter(row["reason"] for row in collect_dicts(rejected_df))
    assert reason_counts == {"bad_body": 5, "null_id": 1, "bad_time": 1}


def test_events_are_published_with_null_fields_and_nested_payloads(spark, tmp_path):
    write_api_responses(
        tmp_path, "github", [EVENT, {**EVENT, "id": 7, "type": None, "payload": "text"}]
    )
    write_api_responses(tmp_path, "github", [EVENT], status=403, first_id=2)
    events_df = ingestion.github_collect(
        spark, str(tmp_path), topic="mine", root=str(tmp_path)
    )
    assert collect_sorted_tuples(events_df, "event_id", "event_type", "payload") == [
        ("1", "PushEvent", '{"a":[null],"z":1}'),
        ("7", None, '"text"'),
    ]
    topic = Deployment(spark, str(tmp_path), topic_names={"github": "mine"}).topic(
        GITHUB
    )
    first, second = (
        json.loads(message)
        for _, message in collect_sorted_tuples(topic.read(), "arrival", "message")
    )
    assert (first["payload"], first["timestamp"], first["day"]) == (
        EVENT["payload"],
        TIME,
        5,
    )
    assert second["event_type"] is None


def test_rejects_only_invalid_entries_and_reports_first_error(spark, tmp_path):
    bad_time_event = {**EVENT, "created_at": "2024-01-05T01:02:03.5Z"}
    entries = [
        EVENT,
        None,
        "text",
        drop_key(bad_time_event, "actor"),
        {**EVENT, "repo": None},
        bad_time_event,
    ]
    write_api_responses(
        tmp_path, "github", entries, json.dumps([EVENT])[:-1], {"message": "no"}, []
    )
    articles = [
        {**ARTICLE, "url": None, "publishedAt": None},
        drop_key(ARTICLE, "author"),
        ARTICLE,
    ]
    write_api_responses(
        tmp_path, "news", {"articles": articles}, {"articles": None}, first_id=5
    )
    rejects = ingestion.reject_invalid(spark, str(tmp_path)).toArrow()
    assert collect_sorted_tuples(rejects, "response_id", "position", "reason") == [
        (1, 1, "not_object"),
        (1, 2, "not_object"),
        (1, 3, "missing_key"),
        (1, 4, "missing_key"),
        (1, 5, "bad_time"),
        (2, -1, "bad_body"),
        (3, -1, "bad_body"),
        (5, 0, "null_url"),
        (5, 1, "missing_key"),
        (6, -1, "bad_body"),
    ]
    raw_entries = [
        raw
        for _, _, raw in collect_sorted_tuples(
            rejects, "response_id", "position", "raw"
        )
    ]
    assert [json.loads(raw) for raw in raw_entries[:5]] == entries[1:]


def test_articles_get_hashed_id_and_default_author(spark, tmp_path):
    authors = [None, "", " "]
    write_api_responses(
        tmp_path,
        "news",
        {"articles": [{**ARTICLE, "author": name} for name in authors]},
    )
    articles_df = ingestion.news_collect(spark, str(tmp_path))
    assert collect_sorted_tuples(articles_df, "article_id", "category", "author") == [
        (ARTICLE_ID, "science", author) for author in (" ", "Unknown", "Unknown")
    ]


def test_article_id_is_stable_across_providers(spark, tmp_path):
    field_paths = {
        name: f"item.{name}" for name in ("title", "content", "source", "author", "url")
    }
    provider = NewsProvider(
        "own", "list", **field_paths, published="at", read_time=epoch_seconds
    )
    provider_article = {
        "item": {"url": ARTICLE["url"], "title": "Other"},
        "at": 1704416523,
    }
    write_api_responses(tmp_path, "news", {"articles": [ARTICLE]})
    write_api_responses(
        tmp_path,
        "own",
        {"list": [provider_article, {**provider_article, "at": "1704416523"}]},
        first_id=2,
    )
    merged_df = ingestion.news_feed_union(spark, str(tmp_path), others=[provider])
    columns = ("article_id", "title", "providers", "n_copies")
    assert collect_sorted_tuples(merged_df, *columns) == [
        (ARTICLE_ID, "T", ["news", "own"], 2)
    ]

    deployment = Deployment(spark, str(tmp_path / "root"), news_providers=[provider])
    deployment.collect(str(tmp_path), [NEWS])
    published = [
        json.loads(row["message"])
        for row in collect_dicts(deployment.topic(NEWS).read())
    ]
    assert [article["article_id"] for article in published] == [ARTICLE_ID] * 2


def test_poll_yield_counts_failures_rejects_and_new_records(spark, tmp_path):
    def make_page(*event_ids):
        return [{**EVENT, "id": event_id} for event_id in event_ids]

    write_api_responses(
        tmp_path,
        "github",
        make_page(1, 2, 2),
        [*make_page(2, 3), "junk"],
        make_page(4, None),
        [],
        "<html>",
    )
    write_api_responses(tmp_path, "github", make_page(9), status=None, first_id=6)
    assert collect_dicts(ingestion.poll_yield(spark, str(tmp_path))) == [
        {
            "feed": "github",
            "request": "science",
            "day": START.date(),
            "n_polls": 6,
            "n_failed": 1,
            "n_bad_bodies": 1,
            "n_rejected": 1,
            "n_accepted": 7,
            "n_new": 4,
            "n_without_overlap": 2,
        }
    ]
