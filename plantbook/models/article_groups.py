"""Naive Bayes classifier that suggests an article's group from the words in its description.

The model is a table with one row per word and scoring is a join against it, so rare words need not be pruned.
"""

from datetime import datetime
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_max,
    arrays_zip,
    coalesce,
    explode,
    lit,
    nvl,
    regexp_extract_all,
    size,
    struct,
    transform,
)

from plantbook.functions.codes import build_join_key
from plantbook.functions.dates import sql_literal
from plantbook.operators.relational import lookup, named, summarize
from plantbook.sources.scratch import materialize_as_parquet
from plantbook.sources.tables import Tables
from plantbook.warehouse.dimensions import (
    ARTICLE_HIERARCHY,
    get_articles_with_hierarchy,
    build_dimensions_from_staging,
)

# Additive smoothing: the pseudocount added to every (word, group) pair.
_SMOOTHING = 0.2

# Log-likelihoods are fixed-point integers at this scale, so their sums do not depend on summation order.
_FIXED_POINT_SCALE = 1_000_000


def suggest_groups(staging: Tables, cutoff: datetime) -> DataFrame:
    """Train on articles with a known group and no change since `cutoff`, and predict a group for all others.

    Returns `article_code`, `actual_group` and `suggested_group`, which is null only if the training set is empty.
    """
    # The pattern also matches an empty token at the end, so descriptions with no letters still produce one token.
    words = regexp_extract_all(
        coalesce(build_join_key("descrizion"), lit("")), lit(r"\p{L}+|\z"), 0
    )
    is_training = f"art_group_code IS NOT NULL AND coalesce(timestamp_src < {sql_literal(cutoff)}, true)"
    columns = named(
        article_code="codicearti", actual_group="art_group_code", is_settled=is_training
    )
    articles = get_articles_with_hierarchy(
        build_dimensions_from_staging(staging, *ARTICLE_HIERARCHY)
    )
    tokens = materialize_as_parquet(
        articles.select(*columns, explode(array_distinct(words)).alias("word")), "words"
    )
    counts = materialize_as_parquet(
        summarize(
            tokens.filter("is_settled"), ["word", "actual_group"], uses="count(*)"
        ),
        "words",
    )

    weight_sql = f"bigint({_FIXED_POINT_SCALE} * log1p(uses / {_SMOOTHING}D))"
    model = summarize(
        counts,
        ["word"],
        gains=f"map_from_entries(collect_list(struct(actual_group, {weight_sql})))",
    )
    to_score = tokens.filter("NOT is_settled")
    article_weights = summarize(
        lookup(to_score, model, "word", salt_from=to_score),
        ["article_code", "actual_group"],
        known="collect_list(gains)",
    )
    return article_weights.select(
        "article_code",
        "actual_group",
        _most_likely_group(counts, model.count()).alias("suggested_group"),
    )


def _most_likely_group(counts: DataFrame, vocab_size: int) -> Column:
    """Return an expression for an article's highest-scoring group.

    The `known` column holds one map per in-vocabulary word, from each group containing it to its log-likelihood gain.
    """
    # Only one row per group in the code table is collected to the driver.
    totals = summarize(
        counts,
        ["actual_group"],
        articles="sum(uses) FILTER (WHERE word = '')",
        words="sum(uses)",
    )
    if not (groups := totals.collect()):
        return lit(None).cast("string")
    group_params = arrays_zip(
        lit([group.actual_group for group in groups]).alias("code"),
        lit(
            [round(_FIXED_POINT_SCALE * log(group.articles)) for group in groups]
        ).alias("prior"),
        lit(
            [
                round(-_FIXED_POINT_SCALE * log(group.words / _SMOOTHING + vocab_size))
                for group in groups
            ]
        ).alias("unseen"),
    )

    def score_group(group: Column) -> Column:
        base_score = group["prior"] + size("known").cast("long") * group["unseen"]
        score = aggregate(
            "known",
            base_score,
            lambda acc, weights: acc + nvl(weights[group["code"]], lit(0)),
        )
        return struct(score.alias("score"), group["code"].alias("code"))

    return array_max(transform(group_params, score_group))["code"]
