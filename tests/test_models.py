"""Model tests against held-out labels and on minimal training data."""

import random
from collections import Counter, defaultdict
from statistics import mean

from feedlake.functions.times import utc
from feedlake.models.topics import TopicModel
from feedlake.plans.dns.queries import dns_client_outlier_model, domain_risk_model
from feedlake.plans.news.queries import news_category_model
from feedlake.plans.papers.queries import (
    abstract_topic_model,
    arxiv_category_model_stream,
)
from feedlake.runtime.session import temporary_settings
from feedlake.runtime.sizes import BROADCAST_SETTING
from feedlake.runtime.workspace import materialize
from tests.support import (
    at,
    write_input_file,
    add_write_log_columns,
    collect_dicts,
    sample_data_dir,
    sample_table,
    create_df,
    collect_sorted_tuples,
)

OLD_TIMESTAMP = utc(2023, 6, 1)


def test_news_model_predicts_categories_without_label_leakage(spark, tmp_path):
    predictions = news_category_model(spark, sample_data_dir("sf0.1")).toArrow()
    rows = collect_dicts(predictions)
    assert mean(row["predicted"] == row["category"] for row in rows) >= 0.85
    assert all(0 <= row["confidence"] <= 1 for row in rows)

    articles = sample_table("sf0.1", "news_articles").to_pylist()
    holdout_ids = set(predictions["article_id"].to_pylist())
    relabelled = [
        a | {"category": "?"} if a["article_id"] in holdout_ids else a for a in articles
    ]
    write_input_file(tmp_path, "news_articles", relabelled)
    columns = ("article_id", "predicted")
    rerun_df = news_category_model(spark, str(tmp_path))
    assert collect_sorted_tuples(rerun_df, *columns) == collect_sorted_tuples(
        predictions, *columns
    )


def test_news_model_handles_empty_and_single_class_training_data(spark, tmp_path):
    write_input_file(
        tmp_path,
        "news_articles",
        add_write_log_columns([{"article_id": "new", "category": "x"}]),
    )
    assert collect_sorted_tuples(news_category_model(spark, str(tmp_path))) == []
    training_rows = [{"article_id": "old", "category": "", "ts": OLD_TIMESTAMP}]
    write_input_file(
        tmp_path, "news_articles", add_write_log_columns(training_rows, first_seq=2)
    )
    assert collect_sorted_tuples(news_category_model(spark, str(tmp_path))) == [
        ("new", "x", "", 1.0)
    ]


def test_arxiv_model_is_accurate_with_1000_training_papers(spark, tmp_path):
    papers = sample_table("sf0.1", "arxiv_papers").to_pylist()
    historical_ids = sorted(
        {paper["id"] for paper in papers if paper["ts"] < utc(2024, 1, 1)}
    )
    excluded_ids = set(
        random.Random(6).sample(historical_ids, len(historical_ids) - 1000)
    )
    write_input_file(
        tmp_path,
        "arxiv_papers",
        [paper for paper in papers if paper["id"] not in excluded_ids],
    )
    rows = collect_dicts(arxiv_category_model_stream(spark, str(tmp_path)))
    assert all(len(set(row["suggestions"])) == 3 for row in rows)
    labelled = [row for row in rows if row["category"] is not None]
    assert mean(row["category"] == row["suggestions"][0] for row in labelled) >= 0.8
    assert mean(row["category"] in row["suggestions"] for row in labelled) >= 0.85


def test_resumed_stream_reuses_model_and_scores_each_paper_once(spark, tmp_path):
    def ingest(first_seq, *papers):
        write_input_file(
            tmp_path, "arxiv_papers", add_write_log_columns(list(papers), first_seq)
        )
        result = arxiv_category_model_stream(
            spark, str(tmp_path), root=str(tmp_path / "root")
        )
        return collect_sorted_tuples(result, "id", "suggestions")

    examples = [
        {"id": c, "title": c, "category": c, "ts": OLD_TIMESTAMP}
        for c in ("cat", "dog", "eel")
    ]
    assert ingest(1, *examples[:2], {"id": "1", "abstract": "Dog"}) == [
        ("1", ["dog", "cat"])
    ]
    second_batch = [
        examples[2],
        {"id": "1", "title": "cat"},
        {"id": "2", "title": "cat eel"},
    ]
    assert ingest(4, *second_batch) == [("1", ["dog", "cat"]), ("2", ["cat", "dog"])]


def purity(assignments) -> float:
    category_counts = defaultdict(Counter)
    for row in collect_dicts(assignments):
        assert 0 <= row["topic"] < 8 and len(set(row["topic_terms"])) == 10
        if row["category"] is not None:
            category_counts[row["topic"]][row["category"]] += 1
    majority_count = sum(max(counts.values()) for counts in category_counts.values())
    return majority_count / sum(counts.total() for counts in category_counts.values())


def test_topic_model_recovers_categories_and_is_deterministic(spark):
    assignments = abstract_topic_model(spark, sample_data_dir("sf0.1")).toArrow()
    assert purity(assignments) >= 0.6
    assert collect_sorted_tuples(
        abstract_topic_model(spark, sample_data_dir("sf0.1"))
    ) == collect_sorted_tuples(assignments)


def test_topic_model_uses_terms_outside_1000_most_frequent(spark, tmp_path):
    rng = random.Random(4)

    def make_paper(paper_id: int) -> dict:
        filler_terms = (f"filler{n}" for n in rng.sample(range(1000), 60))
        topic_terms = (f"group{paper_id % 8}word{n}" for n in rng.sample(range(40), 10))
        return dict(
            id=str(paper_id),
            category=str(paper_id % 8),
            abstract=" ".join([*filler_terms, *topic_terms]),
        )

    write_input_file(
        tmp_path,
        "arxiv_papers",
        add_write_log_columns([make_paper(paper_id) for paper_id in range(2400)]),
    )
    write_input_file(tmp_path, "lexicon", [])
    assert purity(abstract_topic_model(spark, str(tmp_path))) > 0.99


def count_shuffled_rows(plan) -> int:
    metric = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    child_total = sum(
        count_shuffled_rows(children.apply(n)) for n in range(children.size())
    )
    return child_total + (metric.get().value() if metric.isDefined() else 0)


def test_training_pass_shuffles_far_fewer_rows_than_term_occurrences(
    spark, tmp_path, monkeypatch
):
    shuffle_counts = []

    def materialize_spy(df):
        if "vector" in df.columns:
            df.collect()
            shuffle_counts.append(
                count_shuffled_rows(df._jdf.queryExecution().executedPlan())
            )
        return materialize(df)

    monkeypatch.setattr("feedlake.models.topics.materialize", materialize_spy)
    positions_df = spark.range(4000).selectExpr(
        "id", "explode(sequence(1, 40)) AS place"
    )
    occurrences_df = materialize(
        positions_df.selectExpr("id", "string(id % 2 * 30 + place) AS term")
    )
    model = TopicModel(spark, str(tmp_path / "topics"), n_topics=2)
    no_broadcast_conf = {
        BROADCAST_SETTING: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with temporary_settings(
        spark, no_broadcast_conf | {"spark.sql.adaptive.enabled": "false"}
    ):
        model.train(occurrences_df)
    assert 0 < max(shuffle_counts) < occurrences_df.count() / 5
    groups = collect_sorted_tuples(
        model.assign(occurrences_df).selectExpr("id % 2", "topic").distinct()
    )
    assert groups in ([(0, 0), (1, 1)], [(0, 1), (1, 0)])


def test_unknown_terms_and_empty_topics_do_not_affect_assignment(spark, tmp_path):
    def make_occurrences(**texts):
        pairs = [
            (doc_id, term) for doc_id, text in texts.items() for term in text.split()
        ]
        return create_df(spark, "id string, term string", pairs)

    model = TopicModel(spark, str(tmp_path / "topics"))
    model.train(make_occurrences(a="cat", b="cat", c="dog"))
    topics = dict(
        collect_sorted_tuples(
            model.assign(make_occurrences(a="cat", b="cat eel", c="dog", d="dog eel"))
        )
    )
    assert topics["a"] == topics["b"] != topics["c"] == topics["d"]
    assert collect_sorted_tuples(model.assign(make_occurrences(e="eel"))) == [("e", 0)]
    assert collect_sorted_tuples(model.assign(make_occurrences())) == []


def test_classifier_supports_high_cardinality_labels(spark, tmp_path):
    training_rows = [
        {
            "article_id": str(n),
            "category": f"c{n}",
            "title": f"a{n} b{n}",
            "ts": OLD_TIMESTAMP,
        }
        for n in range(600)
    ]
    write_input_file(
        tmp_path,
        "news_articles",
        add_write_log_columns(
            [*training_rows, {"article_id": "x", "title": "a599 b599"}]
        ),
    )
    predictions_df = news_category_model(spark, str(tmp_path), n_features=2**11)
    assert collect_sorted_tuples(predictions_df, "predicted") == [("c599",)]


def test_fewer_terms_than_topics(spark, tmp_path):
    abstracts = {"a": "The cat", "b": "cat", "c": "dog", "d": "the", "e": None}
    write_input_file(
        tmp_path,
        "arxiv_papers",
        add_write_log_columns([{"id": k, "abstract": v} for k, v in abstracts.items()]),
    )
    write_input_file(tmp_path, "lexicon", [{"term": "the", "is_stop": True}])
    assignments = collect_sorted_tuples(
        abstract_topic_model(spark, str(tmp_path)), "id", "topic_terms"
    )
    assert {paper_id: terms[0] for paper_id, terms in assignments} == {
        "a": "cat",
        "b": "cat",
        "c": "dog",
    }


def test_harmful_domains_get_higher_risk_scores(spark):
    rows = collect_dicts(domain_risk_model(spark, sample_data_dir("sf0.01")))
    harmful_scores, benign_scores = (
        [row["risk"] for row in rows if row["harmful"] is label]
        for label in (True, False)
    )
    roc_auc = mean(
        (a > b) + (a == b) / 2 for a in harmful_scores for b in benign_scores
    )
    assert roc_auc >= 0.8
    assert all(0 <= row["risk"] <= 1 for row in rows)
    assert (
        len({row["name"] for row in rows})
        == len(rows)
        > len(harmful_scores) + len(benign_scores)
    )


def test_anomalous_clients_outrank_steady_high_volume_client(spark, tmp_path):
    rng, rows = random.Random(5), []

    def add_messages(client, day, count, **overrides):
        defaults = {
            "is_response": False,
            "message_id": 1,
            "flags": 0,
            "record_type": "A",
        }
        for _ in range(count):
            fields = {"query_id": str(len(rows)), "client": client, "ts": at(days=day)}
            rows.append({**defaults, "domain": "a.example", **fields, **overrides})

    for day in range(-8, 6):
        add_messages("always busy", day, 200)
        for client in ["flooding", "failing", None, *map(str, range(20))]:
            add_messages(client, day, rng.randint(4, 8))
    add_messages("flooding", 5, 200)
    add_messages("failing", 4, 15, is_response=True, flags=3)
    write_input_file(tmp_path, "dns_messages", add_write_log_columns(rows))
    ranked_df = dns_client_outlier_model(spark, str(tmp_path))
    assert collect_sorted_tuples(ranked_df, "rank") == [
        (rank,) for rank in range(1, 24)
    ]
    assert collect_sorted_tuples(
        ranked_df.filter("rank <= 2"), "client", "main_signal"
    ) == [
        ("failing", "failures"),
        ("flooding", "volume"),
    ]
