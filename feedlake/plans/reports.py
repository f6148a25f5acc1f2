"""Citation, activity and trend reports built from a deployment's tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.feeds import ARXIV, GITHUB, NEWS
from feedlake.operators import activity, research, terms
from feedlake.operators.dedupe import dedupe_keep_first
from feedlake.runtime.parallel import parallel_map
from feedlake.storage.tables import VERSION, VersionedTable
from feedlake.streaming.deployment import Deployment

#: Maps each report to its key columns and primary metric.
REPORT_METRICS = {
    "commits_citing_paper": (("event_id", "position"), "rank"),
    "daily_repo_activity": (("day", "repository", "event_type"), "n_users"),
    "period_trend_report": (
        ("level", "category", "year", "quarter", "month"),
        "n_papers",
    ),
    "topic_year_over_year": (("category", "year"), "share"),
    "trending_topics": (("day", "term"), "score"),
}

_MAX_CITING_COMMITS = 1000
_EVENT_COLUMNS = (
    "event_id",
    "event_type",
    "repository",
    "`user` AS login",
    "payload",
    "timestamp AS ts",
)


def deployment_reports(
    deployment: Deployment, lexicon: DataFrame, paper_id: str
) -> dict[str, DataFrame]:
    """Return reports keyed by name. Citing commits use the hot tier; the rest use the cold tier."""
    event_tiers = deployment.tiers(GITHUB)
    recent_events = event_tiers.hot.read(deployment.now()).selectExpr(*_EVENT_COLUMNS)
    mentions = recent_events.filter(activity.may_contain(F.col("payload"), paper_id))
    events_with_counts = activity.with_commit_count(
        event_tiers.cold.read().selectExpr(*_EVENT_COLUMNS)
    )
    papers = (
        deployment.tiers(ARXIV).cold.read().selectExpr("category", "timestamp AS ts")
    )
    articles = (
        deployment.tiers(NEWS)
        .cold.read()
        .selectExpr(*NEWS.key, "title", "timestamp AS ts")
    )
    headlines = dedupe_keep_first(
        articles, ["article_id"], F.struct(F.isnull("category"), "category")
    )
    return {
        "commits_citing_paper": research.newest_citing_commits(
            mentions, paper_id, _MAX_CITING_COMMITS
        ),
        "daily_repo_activity": activity.daily_activity(events_with_counts),
        "period_trend_report": research.period_counts(papers, "category", "n_papers"),
        "topic_year_over_year": research.year_over_year(papers, "category", "n_papers"),
        "trending_topics": terms.trending_terms(headlines, "title", lexicon),
    }


def write_reports(
    deployment: Deployment, lexicon: DataFrame, paper_id: str
) -> dict[str, DataFrame]:
    """Write each report as a new version of `<root>/reports/<name>` and return the written data."""
    reports = deployment_reports(deployment, lexicon, paper_id)

    def write_report(name: str) -> DataFrame:
        path = f"{deployment.root}/reports/{name}"
        table = VersionedTable(deployment.spark, path, reports[name].schema)
        table.append(reports[name], version := table.next_version())
        return table.read(under=[version]).drop(VERSION)

    return dict(zip(reports, parallel_map(deployment.spark, write_report, reports)))
