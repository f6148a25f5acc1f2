"""DNS answer processing: IP geolocation, CNAME resolution and record observations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.functions.columns import evaluate_once
from feedlake.functions.network import canonical_domain, ipv4_number
from feedlake.operators.graphs import resolve_link_chains
from feedlake.operators.joins import with_best_match
from feedlake.runtime.sizes import repartition_if_small
from feedlake.runtime.workspace import materialize

_MAX_IPV4_ADDRESS = 2**32 - 1
#: Host bits for each block size. A block contains 2**bits addresses.
_BLOCK_BITS = (0, 4, 8, 12, 16, 20, 24, 28)
_NAME_VALUED_RECORD_TYPES = ("CNAME", "NS", "PTR")


def answers_of_type(messages: DataFrame, record_type: str) -> DataFrame:
    """Explode answers of `record_type` into rows with `position`, `name`, `ttl` and `data`."""
    return (
        messages.select("*", F.posexplode("answers").alias("position", "answer"))
        .filter(F.col("answer.type") == record_type)
        .select("*", "answer.name", "answer.ttl", "answer.data")
        .drop("answers", "answer")
    )


def build_address_blocks(ip_ranges: DataFrame) -> DataFrame:
    """Split IP ranges into CIDR blocks for `geolocate`, keeping the narrowest range per block.

    A range has at most 30 blocks of each size, and an address belongs to one block of each size.
    This bounds the number of rows compared per lookup, even for wide or nested ranges.
    """
    block_bounds = (
        repartition_if_small(ip_ranges, "range_id")
        .selectExpr(
            "struct(CAST(ip_to AS decimal(19)) - ip_from AS width, range_id, country) AS match",
            "greatest(ip_from, 0) AS start",
            f"least(ip_to, {_MAX_IPV4_ADDRESS}) + 1 AS stop",
            f"explode(array{_BLOCK_BITS}) AS bits",
        )
        .selectExpr(
            "match",
            "bits",
            "-shiftright(-start, bits) AS first",
            "shiftright(stop, bits) - 1 AS last",
        )
        .filter("first <= last")
    )
    # A block is needed only if its parent block (16 times larger) extends beyond the range.
    boundary_blocks = (
        "array_union(sequence(first, first + 15), sequence(last - 15, last))"
    )
    not_covered_by_parent = (
        f"block & ~15 < first OR block | 15 > last OR bits = {_BLOCK_BITS[-1]}"
    )
    return materialize(
        block_bounds.selectExpr("*", f"explode({boundary_blocks}) AS block")
        .filter(f"block BETWEEN first AND last AND ({not_covered_by_parent})")
        .groupBy(F.expr("block * 32 + bits").alias("key"))
        .agg(F.min("match").alias("match"))
    )


def geolocate(df: DataFrame, address_column: str, blocks: DataFrame) -> DataFrame:
    """Add `range_id` and `country` from the narrowest range containing each IPv4 address.

    Ties are broken by the lowest range id. Invalid and unmatched addresses get nulls.
    """
    with_ip_number = df.withColumn(
        "number", evaluate_once(ipv4_number(F.col(address_column)))
    )
    block_keys = [
        F.expr(f"shiftright(number, {bits}) * 32 + {bits}") for bits in _BLOCK_BITS
    ]
    geolocated = with_best_match(with_ip_number, "number", block_keys, blocks)
    return geolocated.select(*df.columns, "match.range_id", "match.country")


def resolve_alias_chains(messages: DataFrame) -> DataFrame:
    """Apply `resolve_link_chains` to each name's latest CNAME record across all responses."""
    links = (
        answers_of_type(messages.select("seq", "ts", "answers"), "CNAME")
        .dropna(subset=["name", "data"])
        .groupBy(canonical_domain("name").alias("name"))
        .agg(F.max_by("data", F.struct("ts", "seq", "position")).alias("target"))
    )
    return resolve_link_chains(links.withColumn("target", canonical_domain("target")))


def extract_record_observations(messages: DataFrame) -> DataFrame:
    """Extract each response's distinct, complete records, with normalized domain names."""

    def normalize_answer(answer: Column) -> Column:
        is_name_valued = answer["type"].isin(*_NAME_VALUED_RECORD_TYPES)
        data = F.when(is_name_valued, canonical_domain(answer["data"])).otherwise(
            answer["data"]
        )
        name = canonical_domain(answer["name"])
        record = F.struct(
            name.alias("name"), answer["type"].alias("type"), data.alias("data")
        )
        return F.struct(record.alias("record"), answer["ttl"].alias("ttl"))

    ttls = F.filter("listed", lambda entry: entry["record"] == F.col("record"))["ttl"]
    return (
        messages.filter("is_response")
        .select("ts", F.transform("answers", normalize_answer).alias("listed"))
        .withColumn("record", F.explode(F.array_distinct("listed.record")))
        .select(
            "record.*",
            F.col("ts").alias("first_seen"),
            F.col("ts").alias("last_seen"),
            F.lit(1).alias("n_responses"),
            F.array_min(ttls).alias("min_ttl"),
            F.array_max(ttls).alias("max_ttl"),
        )
        .dropna(subset=["name", "type", "data"])
    )


def merge_record_observations(observations: DataFrame) -> DataFrame:
    """Aggregate to one row per record. The result can be merged again with later observations."""
    return observations.groupBy("name", "type", "data").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("n_responses").alias("n_responses"),
        F.min("min_ttl").alias("min_ttl"),
        F.max("max_ttl").alias("max_ttl"),
    )
