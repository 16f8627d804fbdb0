"""Batch evaluation of all saved searches.

Comparing every search with every snapshot would require a cross join. Instead, the catalog is
deduplicated on its four searchable text columns (``profile``) and the searches on their set of text
filters (``wording``). Candidate pairs come from an equi-join on an n-gram blocking key. The empty
filter set matches every profile and needs no join.

Match counts are computed without joining individual searches to the catalog. Price bounds are
sorted together with the prices for their filter set, and each count is the difference between the
cumulative sums at the two bounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, md5, to_json, unhex, when

from listinglake.catalog.search import (
    DEFAULT_PAGE_SIZE,
    DEFAULT_SORT,
    MAX_PAGE_SIZE,
    NULLS_LAST,
    SORT_COLUMNS,
    SORT_KEYS,
    TEXT_FILTERS,
    page_count,
    with_first_image,
)
from listinglake.functions.money import is_price_drop, ratio
from listinglake.functions.text import contains_pattern
from listinglake.operators.grouping import prepare_skew_join_lookup
from listinglake.operators.joins import salted_join
from listinglake.operators.ordered import (
    SUM,
    RunningAggregate,
    find_hot_keys,
    with_row_number,
    previous_row,
    with_running_aggregates,
)
from listinglake.operators.temporal import MICROSECONDS_PER_DAY
from listinglake.schemas import (
    DOUBLE,
    LONG,
    MONEY,
    SNAPSHOT_KEYS,
    STRING,
    TIMESTAMP,
    struct,
)
from listinglake.snapshots import priced, with_prices
from listinglake.sources.storage import new_output_path, stage
from listinglake.sources.tables import read_tables
from listinglake.sources.versions import VersionedTable

SEARCHED_COLUMNS = list(dict.fromkeys(TEXT_FILTERS.values()))
PROFILE_EXPR = f"struct({', '.join(SEARCHED_COLUMNS)}) AS profile"
PRICE_BOUND_COLUMNS = ["min_price", "max_price"]
WITHIN_BOUNDS = (
    "(min_price IS NULL OR current_price >= min_price) "
    "AND (max_price IS NULL OR current_price <= max_price)"
)
NGRAM_LENGTHS = (3, 2, 1)
ALERT_SCHEMA = struct(
    search_id=LONG,
    ref_no=STRING,
    scraped_at=TIMESTAMP,
    previous_price=MONEY,
    current_price=MONEY,
    drop_percent=DOUBLE,
)


def validate_searches(searches: DataFrame) -> DataFrame:
    """Fill in the default page number and size, and flag invalid searches as ``refused``."""
    invalid_bound = " OR ".join(
        f"{b} < 0 OR isnan({b})" for b in ("min_price", "max_price")
    )
    is_invalid = f"(page_no < 1 OR page_size < 1 OR page_size > {MAX_PAGE_SIZE} OR {invalid_bound})"
    with_defaults = searches.fillna({"page_no": 1, "page_size": DEFAULT_PAGE_SIZE})
    return with_defaults.withColumn("refused", expr(f"{is_invalid} IS TRUE"))


def prepare_valid_searches(searches: DataFrame) -> DataFrame:
    """Stage the valid searches, with text filters as LIKE patterns and a supported ``sort_by``.

    ``wording`` is a hash of the patterns. ``view`` also covers the sort order and price bounds, so
    it identifies an ordered result set.
    """
    patterns = {name: contains_pattern(col(name)) for name in TEXT_FILTERS}
    sort = when(col("sort_by").isin(*SORT_KEYS), col("sort_by")).otherwise(DEFAULT_SORT)
    valid_searches = (
        validate_searches(searches).filter("NOT refused").drop("refused", "keywords")
    )
    return stage(
        valid_searches.withColumns({**patterns, "sort_by": sort})
        .withColumn("wording", _digest(*TEXT_FILTERS))
        .withColumn("view", _digest("wording", "sort_by", *PRICE_BOUND_COLUMNS))
    )


def match_profiles(valid_searches: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return matching ``(wording, profile)`` pairs. ``profiles`` must be distinct and staged."""
    filter_sets = valid_searches.select("wording", *TEXT_FILTERS).distinct()
    keyed_filters = filter_sets.withColumn("anchor", _filter_blocking_key())
    lowercased = profiles.selectExpr(
        "*", *(f"lower(profile.{c}) AS _{c}" for c in SEARCHED_COLUMNS)
    )
    ngram_index = lowercased.withColumn("anchor", explode(_profile_blocking_keys()))
    predicate = " AND ".join(
        f"({f} IS NULL OR _{c} LIKE {f})" for f, c in TEXT_FILTERS.items()
    )
    filtered_matches = salted_join(
        ngram_index, keyed_filters, ["anchor"], "profile"
    ).filter(predicate)
    with_null_filters = profiles.withColumns(
        dict.fromkeys(TEXT_FILTERS, lit(None).cast("string"))
    )
    unfiltered_matches = with_null_filters.select(_digest(*TEXT_FILTERS), "profile")
    return stage(
        filtered_matches.select("wording", "profile").union(unfiltered_matches)
    )


def count_within_bounds(
    histogram: DataFrame, queries: DataFrame, keys: list[str]
) -> DataFrame:
    """Sum the ``histogram`` counts within each query's price bounds as ``total``, per ``keys``."""
    # Null prices sort first, so setting either bound starts the range above them.
    null_sentinel = "double('-inf')"
    min_sentinel = "-1e300"
    lower_bound = (
        f"nvl(min_price, if(max_price IS NULL, {null_sentinel}, {min_sentinel}))"
    )
    bounds_expr = f"stack(2, {lower_bound}, -1, nvl(max_price, double('inf')), 1) AS (amount, side)"
    amount_expr = f"nvl(double(current_price), {null_sentinel}) AS amount"
    events = histogram.selectExpr(*keys, amount_expr, "0 AS side", "count").unionByName(
        queries.selectExpr(*keys, "view", bounds_expr, "0L AS count"),
        allowMissingColumns=True,
    )
    cumulative = with_running_aggregates(
        events,
        keys,
        ["amount", "side", "view"],
        {"so_far": RunningAggregate(SUM, "count")},
    )
    bounds_by_query = cumulative.filter("side <> 0").groupBy(*keys, "view")
    return bounds_by_query.agg(expr("greatest(sum(side * so_far), 0) AS total"))


def count_search_matches(
    searches: DataFrame, parts: DataFrame, prices: DataFrame
) -> DataFrame:
    """Return each search's ``refused`` flag and, if it is valid, its match and page counts."""
    valid_searches = prepare_valid_searches(searches)
    profiles = _count_by_profile(parts)
    offers = with_prices(parts, prices).selectExpr(PROFILE_EXPR, "current_price")
    histogram = _count_offers_by_text_filter(
        offers, match_profiles(valid_searches, profiles), ["profile"], profiles
    )
    queries = valid_searches.select("wording", "view", *PRICE_BOUND_COLUMNS).distinct()
    totals = count_within_bounds(histogram, queries, ["wording"]).select(
        "view", "total"
    )
    search_totals = valid_searches.select("search_id", "view").join(
        prepare_skew_join_lookup(totals), "view"
    )
    return (
        validate_searches(searches)
        .join(search_totals, "search_id", "left")
        .select(
            "search_id",
            "refused",
            "total",
            page_count("nullif(page_size, 0)").alias("pages"),
        )
    )


def search_pages(
    searches: DataFrame, parts: DataFrame, prices: DataFrame, images: DataFrame
) -> DataFrame:
    """Return each valid search's requested page, with ``pos`` as the position in the full results.

    Matches are first counted in narrow buckets of each sort key. Only buckets that overlap a
    requested page are materialized and sorted, so a deep page costs no more than the first.
    """
    valid_searches = prepare_valid_searches(searches)
    profiles = _count_by_profile(parts)
    profile_matches = match_profiles(valid_searches, profiles)
    stack_args = ", ".join(
        f"'{sort}', nvl({key}, {NULLS_LAST})" for sort, key in SORT_KEYS.items()
    )
    output_columns = [*SNAPSHOT_KEYS, "title", "people_viewing", "current_price"]
    catalog = (
        stage(with_prices(parts, prices).selectExpr(*output_columns, PROFILE_EXPR))
        .selectExpr(
            "*", f"stack({len(SORT_KEYS)}, {stack_args}) AS (sort_by, sort_key)"
        )
        .withColumn("band", _sort_bucket())
    )
    bucket_keys = ["wording", "sort_by", "band"]
    profile_sorts = profile_matches.join(
        prepare_skew_join_lookup(
            valid_searches.select("wording", "sort_by").distinct()
        ),
        "wording",
    )
    offers = catalog.select("profile", "sort_by", "band", "current_price")
    histogram = stage(
        _count_offers_by_text_filter(offers, profile_sorts, ["profile", "sort_by"])
    )
    requested_buckets = stage(
        _find_requested_buckets(valid_searches, histogram, bucket_keys)
    )

    profile_buckets = profile_matches.join(
        prepare_skew_join_lookup(requested_buckets.select(bucket_keys).distinct()),
        "wording",
    )
    bucket_rows = stage(
        catalog.join(profile_buckets, ["profile", "sort_by", "band"]).drop("profile")
    )
    candidates = salted_join(
        bucket_rows, requested_buckets, bucket_keys, "ref_no, scraped_at"
    ).filter(WITHIN_BOUNDS)
    ranked_in_bucket = with_row_number(candidates, ["view", "band"], SORT_COLUMNS)
    ranked = ranked_in_bucket.withColumn("pos", expr("pos + earlier"))
    positions_expr = "explode(sequence((page_no - 1L) * page_size + 1, bigint(page_no) * page_size)) AS pos"
    pages = stage(
        ranked.join(
            valid_searches.selectExpr("search_id", "view", positions_expr),
            ["view", "pos"],
        )
        .select("search_id", "pos", *output_columns)
        .withColumn("current_price", col("current_price").cast("double"))
    )
    pages_with_images = with_first_image(
        pages, images.join(pages, SNAPSHOT_KEYS, "left_semi")
    )
    return pages_with_images.select(*pages.columns, "image")


def _count_by_profile(df: DataFrame) -> DataFrame:
    return stage(df.selectExpr(PROFILE_EXPR).groupBy("profile").count())


def _count_offers_by_text_filter(
    offers: DataFrame,
    profile_matches: DataFrame,
    join_keys: list[str],
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Count identical ``offers`` for each text filter set that matches their profile."""
    offer_counts = offers.groupBy(offers.columns).count()
    offer_counts = stage(offer_counts) if key_counts is None else offer_counts
    group_columns = [name for name in offers.columns if name != "profile"]
    joined = salted_join(
        offer_counts,
        profile_matches,
        join_keys,
        ", ".join(group_columns),
        sizes=key_counts,
    )
    return joined.groupBy("wording", *group_columns).agg(F.sum("count").alias("count"))


def _find_requested_buckets(
    valid_searches: DataFrame, histogram: DataFrame, bucket_keys: list[str]
) -> DataFrame:
    """Return each query's buckets that overlap a requested page, with row offset ``earlier``."""
    page_range = expr(
        "struct((page_no - 1L) * page_size AS after, bigint(page_no) * page_size AS end)"
    )
    queries = valid_searches.select(
        "view", "wording", "sort_by", *PRICE_BOUND_COLUMNS
    ).distinct()
    query_buckets = queries.join(
        prepare_skew_join_lookup(histogram.select(bucket_keys).distinct()),
        ["wording", "sort_by"],
    )
    running_total = F.sum("total").over(Window.partitionBy("view").orderBy("band"))
    bucket_counts = count_within_bounds(histogram, query_buckets, bucket_keys).filter(
        "total > 0"
    )
    return (
        bucket_counts.withColumn("earlier", running_total - col("total"))
        .join(
            valid_searches.select(
                "view", *PRICE_BOUND_COLUMNS, page_range.alias("page")
            ).distinct(),
            "view",
        )
        .filter("earlier < page.end AND earlier + total > page.after")
        .select("view", *bucket_keys, *PRICE_BOUND_COLUMNS, "earlier")
        .distinct()
    )


def find_price_drops(prices: DataFrame) -> DataFrame:
    """Return the snapshots priced significantly below the listing's previous valid price."""
    history = priced(prices).select(*SNAPSHOT_KEYS, "current_price")
    hot_keys = find_hot_keys(history, ["ref_no"])
    drop_percent = ratio("100 * (previous_price - current_price)", "previous_price")
    return (
        with_running_aggregates(
            history,
            ["ref_no"],
            ["scraped_at"],
            {"before": previous_row("current_price")},
            hot_keys,
        )
        .selectExpr(
            *SNAPSHOT_KEYS, "before.current_price AS previous_price", "current_price"
        )
        .filter(is_price_drop("current_price", "previous_price"))
        .withColumn("drop_percent", drop_percent)
    )


def build_price_drop_alerts(
    searches: DataFrame, parts: DataFrame, prices: DataFrame
) -> DataFrame:
    """Return one alert per price drop and valid search that matches its snapshot."""
    valid_searches = prepare_valid_searches(searches)
    drops = stage(
        find_price_drops(prices).join(
            parts.select(*SNAPSHOT_KEYS, *SEARCHED_COLUMNS), SNAPSHOT_KEYS
        )
    )
    profiles = _count_by_profile(drops)
    salt_expr = ", ".join(SNAPSHOT_KEYS)
    # Bucket prices on a log2 scale so a drop joins only searches whose range overlaps its bucket.
    price_bucket = "floor(log2(least({}, 1e10) + 1))".format
    bucketed_drops = drops.selectExpr(
        *ALERT_SCHEMA.names[1:],
        PROFILE_EXPR,
        f"{price_bucket('current_price')} AS octave",
    )
    profile_matches = match_profiles(valid_searches, profiles)
    matched_drops = stage(
        salted_join(
            bucketed_drops, profile_matches, ["profile"], salt_expr, sizes=profiles
        )
    )
    buckets_expr = f"explode(sequence({price_bucket('nvl(min_price, 0)')}, {price_bucket('max_price')})) AS octave"
    bucketed_searches = valid_searches.selectExpr(
        "search_id", "wording", *PRICE_BOUND_COLUMNS, buckets_expr
    )
    alerts = salted_join(
        matched_drops, bucketed_searches, ["wording", "octave"], salt_expr
    ).filter(WITHIN_BOUNDS)
    return alerts.select(ALERT_SCHEMA.names)


def append_new_alerts(alerts: DataFrame, location: str) -> DataFrame:
    """Append alerts not already in the outbox at ``location``, and return the full outbox."""
    outbox = VersionedTable(alerts.sparkSession, location, ALERT_SCHEMA)
    outbox.upsert(
        alerts.join(outbox.read(), ["search_id", *SNAPSHOT_KEYS], "left_anti")
    )
    return outbox.read()


def _digest(*columns: str) -> Column:
    return unhex(md5(to_json(F.struct(*columns))))


def _filter_blocking_key() -> Column:
    """Build a blocking key from a column name and an n-gram (n <= 3) that every match contains.

    The key is null if there are no text filters, and just the column prefix if the patterns
    contain only wildcards.
    """
    most_selective_first = [
        "model",
        "category",
        "subcategory",
        "make",
        "item_condition",
    ]
    # Prefer runs of literal characters, then fall back to a single escaped character.
    literal_regexes = [
        *(rf"([^%_\\]{{{length}}})" for length in NGRAM_LENGTHS),
        r"\\(.)",
    ]
    ngram_keys = [
        f"'{TEXT_FILTERS[name]}:' || nullif(regexp_extract({name}, r'{regex}', 1), '')"
        for regex in literal_regexes
        for name in most_selective_first
    ]
    fallback_keys = [
        f"nvl2({name}, '{TEXT_FILTERS[name]}:', NULL)" for name in most_selective_first
    ]
    return expr(f"coalesce({', '.join(ngram_keys + fallback_keys)})")


def _profile_blocking_keys() -> Column:
    """Build an array of every blocking key that a filter set matching this profile could have."""
    ngram_exprs = (
        f"transform(regexp_extract_all(_{c}, '(?s)(?=(.{{{length}}}))', 1), t -> '{c}:' || t)"
        for c in SEARCHED_COLUMNS
        for length in (*NGRAM_LENGTHS, 0)
    )
    return expr(
        f"array_distinct(flatten(array_compact(array({', '.join(ngram_exprs)}))))"
    )


def _sort_bucket() -> Column:
    """Bucket ``sort_key`` monotonically: by day, or in steps of about 6% for prices and views."""
    return expr(
        "if(sort_by IN ('price_asc', 'price_desc', 'views'), "
        "floor(signum(sort_key) * ln(abs(sort_key) + 1D) * 16), "
        f"sort_key div {MICROSECONDS_PER_DAY})"
    )


def saved_search_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every saved search and count its matches and result pages."""
    return count_search_matches(
        *read_tables(spark, data_dir, "saved_searches", "silver_parts", "silver_prices")
    )


def saved_search_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result page of every saved search, using its own filters, sort and pagination."""
    tables = ("saved_searches", "silver_parts", "silver_prices", "silver_images")
    return search_pages(*read_tables(spark, data_dir, *tables))


def price_drop_alerts(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Idempotently write each saved search's price drops to an outbox, and return the outbox."""
    tables = read_tables(
        spark, data_dir, "saved_searches", "silver_parts", "silver_prices"
    )
    return append_new_alerts(
        build_price_drop_alerts(*tables), location or new_output_path(spark, "outbox")
    )
