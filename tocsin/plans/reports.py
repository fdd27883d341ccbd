"""Daily situation reports: article and link extraction, JSON archive merging, store updates and profiling."""

import logging
import sys
from datetime import date, timedelta
from html.parser import HTMLParser

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    floor,
    greatest,
    length,
    lit,
    min_by,
    month,
    pandas_udf,
    percentile,
    pmod,
    posexplode,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    to_json,
    transform,
    trim,
    trunc,
    try_to_date,
    when,
    xxhash64,
    year,
)

from tocsin.functions import clock
from tocsin.operators.statistics import histogram, with_row_number
from tocsin.sources import store
from tocsin.sources.increments import (
    DigestIndex,
    sha256_digest,
    iter_pending_increments,
    exclude_known_keys,
)

log = logging.getLogger(__name__)

# Serialise the page parser with the tasks, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ARCHIVE_SCHEMA = (
    "item_no bigint, published string, title string, url string, text string"
)
ARTICLE_SCHEMA = "url string, article_id bigint, report_date date, title string, text string, period date"
PARSED_PAGE_SCHEMA = "title string, dateline string, content string, published_time string, links array<string>, error string"

ITEMS_PER_FILE = 500
# Duplicate texts compress very well, so a size limit alone could assign them all to a single read task.
STORE_WRITE_OPTIONS = {"maxRecordsPerFile": 5000}
DEFAULT_TITLE = "no title"
# The dateline element is also used for other text; treat it as a date only if it contains a year in the 2020s.
DATELINE_HINT = "202"
# Patterns removed from the report body, in order: URLs, the endnotes heading and endnote markers.
NOISE_PATTERNS = (
    r"(?U)https?://\S+",
    r"(?U)www\.\S+",
    r"(?U)Endnotes \S+",
    r"(?U)\[\d+\]",
)
TRIM_PATTERN = r"(?U)\A\s+|(?<!\s)\s+\z"
SCHEME_PATTERN = r"\A[A-Za-z][A-Za-z0-9+.-]*:"


def parse_publication_date(text: Column) -> Column:
    """Strictly parse dates like '2024-03-05' or 'March 5, 2024', or return null. Spark alone is too lenient."""
    iso_date = when(text.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d\z"), text)
    long_date = when(text.rlike(r"\A[A-Za-z]+ \d\d?, (?!0000)\d{4}\z"), text)
    return coalesce(iso_date.try_cast("date"), try_to_date(long_date, "MMMM d, yyyy"))


# Page parsing


class PageParser(HTMLParser):
    """HTML parser for a single page that tracks relevant open elements and groups text nodes by element role."""

    TRACKED_TAGS = frozenset({"div", "h1", "h3", "h6", "script", "style"})
    REPEATABLE_ROLES = frozenset({"card", "code"})

    def __init__(self) -> None:
        super().__init__()
        self.open_elements: list[tuple[str, frozenset[str]]] = []
        self.texts: dict[str, list[str]] = {}
        self.links: list[str] = []
        self.published_time: str | None = None

    @property
    def inside(self) -> frozenset[str]:
        """The roles of all open elements."""
        return self.open_elements[-1][1] if self.open_elements else frozenset()

    def role_of(self, tag: str, attributes: dict[str, str]) -> str | None:
        """Return an element's role on the report site, if any. Most roles apply only to the first matching element."""
        classes = attributes.get("class", "").split()
        role_matches = {
            "code": tag in ("script", "style"),
            "title": tag == "h1",
            "dateline": tag == "h6" and "gb-text" in classes,
            "card": tag == "h3" and "research-card-title" in classes,
            "article": tag == "div" and attributes.get("id") == "printable-area",
            "content": tag == "div"
            and "article" in self.inside
            and "dynamic-entry-content" in classes,
            "notes": tag == "div"
            and "content" in self.inside
            and attributes.get("title") == "Endnotes",
        }
        for role, is_match in role_matches.items():
            if is_match and (role in self.REPEATABLE_ROLES or role not in self.texts):
                return role
        return None

    def end_text_node(self) -> None:
        nodes = self.texts.get("content")
        if nodes and nodes[-1]:
            nodes.append("")

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.end_text_node()
        attributes = {name: value or "" for name, value in reversed(attrs)}
        if tag in self.TRACKED_TAGS:
            role = self.role_of(tag, attributes)
            self.open_elements.append(
                (tag, self.inside | {role} if role else self.inside)
            )
            if role:
                self.texts.setdefault(role, [""])
        elif tag == "a" and "card" in self.inside and attributes.get("href"):
            self.links.append(attributes["href"])
        elif (
            tag == "meta"
            and self.published_time is None
            and attributes.get("property") == "article:published_time"
        ):
            self.published_time = attributes.get("content", "")

    def handle_endtag(self, tag: str) -> None:
        self.end_text_node()
        if tag in self.TRACKED_TAGS:
            for depth in reversed(range(len(self.open_elements))):
                if self.open_elements[depth][0] == tag:
                    del self.open_elements[depth:]
                    break

    def handle_comment(self, data: str) -> None:
        self.end_text_node()

    def handle_data(self, data: str) -> None:
        if "code" not in self.inside:
            text_roles = (
                {"title", "dateline"}
                if "notes" in self.inside
                else {"title", "dateline", "content"}
            )
            for role in self.inside & text_roles:
                self.texts[role][-1] += data


def find_page_parts(pages: pd.Series) -> pd.DataFrame:
    """Extract the raw ``PARSED_PAGE_SCHEMA`` fields from a batch of HTML pages.

    Regular expressions cannot parse nested elements, so this step runs in Python. Text cleaning, date parsing and
    link resolution are done with Spark expressions.
    """
    records = []
    for html in pages:
        parser, error = PageParser(), None
        try:
            parser.feed(html or "")
            parser.close()
        except (AssertionError, ValueError) as exc:
            parser, error = PageParser(), str(exc)
        texts = {
            role: " ".join(filter(None, nodes)) for role, nodes in parser.texts.items()
        }
        records.append(
            {role: texts.get(role) for role in ("title", "dateline", "content")}
            | {
                "published_time": parser.published_time,
                "links": parser.links,
                "error": error,
            }
        )
    return pd.DataFrame(records)


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse each page's date, title and cleaned text, setting ``problem`` for pages that are not valid articles."""
    parallelism = pages.sparkSession.sparkContext.defaultParallelism
    if pages.rdd.getNumPartitions() < parallelism:
        pages = pages.repartition(parallelism, "fetch_no")
    # Marked non-deterministic only so that Spark does not inline the UDF into downstream filters and parse twice.
    parse_page_udf = pandas_udf(
        find_page_parts, PARSED_PAGE_SCHEMA
    ).asNondeterministic()

    parsed = col("parts")
    dateline = regexp_replace(parsed.dateline, TRIM_PATTERN, "")
    raw_date = when(dateline.contains(DATELINE_HINT), dateline).otherwise(
        substring_index(parsed.published_time, "T", 1)
    )
    body = parsed.content
    for pattern in NOISE_PATTERNS:
        body = regexp_replace(body, pattern, "")
    skip_reason = (
        when(parsed.error.isNotNull(), "unreadable")
        .when(parsed.content.isNull(), "no_content")
        .when(col("report_date").isNull(), "no_date")
    )
    return (
        pages.select("fetch_no", "url", parse_page_udf("html").alias("parts"))
        .withColumn("report_date", parse_publication_date(raw_date))
        .select(
            "fetch_no",
            "url",
            "report_date",
            coalesce(
                regexp_replace(parsed.title, TRIM_PATTERN, ""), lit(DEFAULT_TITLE)
            ).alias("title"),
            trim(regexp_replace(body, r"(?U)\s+", " ")).alias("text"),
            skip_reason.alias("problem"),
        )
    )


def report_page_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract title, date and cleaned body text from fetched report pages, and record skipped non-article pages."""
    store.ensure_checkpoint_dir(spark)
    output_dir = output_dir or store.create_scratch_dir(spark)
    pages = parse_pages(
        spark.read.parquet(f"{data_dir}/report_pages.parquet")
    ).checkpoint()

    articles = pages.where(col("problem").isNull()).drop("problem")
    articles.select(
        col("report_date").alias("date"), "title", "url", "text"
    ).write.json(f"{output_dir}/articles")
    skipped = pages.where(col("problem").isNotNull()).select(
        "fetch_no", "url", "problem"
    )
    skipped.write.json(f"{output_dir}/skipped")
    log.info(
        "Report pages: %d are not articles; they are listed in %s/skipped.",
        skipped.count(),
        output_dir,
    )
    return articles


def resolve_url(href: Column, page_url: Column) -> Column:
    """Resolve a link against the page's site root, as a browser would."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(0)))
        return (
            when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(array_append(acc, segment))
        )

    href = btrim(href, lit(" \t\n\r\f"))
    origin = regexp_extract(page_url, SCHEME_PATTERN + "//[^/?#]*", 0)
    path = regexp_extract(href, r"\A/?([^?#]*)", 1)
    query = regexp_extract(href, r"(?s)[?#].*", 0)
    segments = split(regexp_replace(path, r"(\A|/)(\.\.?)\z", "$1$2/"), "/")
    resolved_path = array_join(
        aggregate(segments, array().cast("array<string>"), apply_segment), "/"
    )
    return (
        when(href.rlike(SCHEME_PATTERN), href)
        .when(
            href.startswith("//"),
            concat(regexp_extract(page_url, SCHEME_PATTERN, 0), href),
        )
        .otherwise(concat(origin, lit("/"), resolved_path, query))
    )


def report_link_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each listing page's distinct article links as absolute URLs, numbered by first appearance."""
    pages = spark.read.parquet(f"{data_dir}/report_pages.parquet")
    parse_page_udf = pandas_udf(find_page_parts, PARSED_PAGE_SCHEMA)
    links = array_distinct(
        transform("parts.links", lambda href: resolve_url(href, col("url")))
    )
    return (
        pages.where(col("html").contains("research-card-title"))
        .select("fetch_no", "url", parse_page_udf("html").alias("parts"))
        .select("fetch_no", posexplode(links).alias("position", "link"))
        .select("fetch_no", "link", (col("position") + 1).alias("link_no"))
    )


# Archive and store updates


def get_new_articles(
    pages: DataFrame, known_digests: DataFrame, since: date
) -> DataFrame:
    """Return the first fetch of each article dated ``since`` or later whose URL digest is not in ``known_digests``."""
    first_fetches = (
        parse_pages(pages)
        .where(col("problem").isNull() & (col("report_date") >= since))
        .groupBy("url")
        .agg(
            min_by(
                struct("fetch_no", "report_date", "title", "text"), "fetch_no"
            ).alias("first")
        )
        .select("url", "first.*")
    )
    return exclude_known_keys(first_fetches, col("url"), known_digests, among=pages)


def merge_archive(archive: DataFrame, pages: DataFrame) -> DataFrame:
    """Prepend new articles dated after the archive's latest date, with the resulting row number in ``place``."""
    last_date = archive.agg(F.max(parse_publication_date(col("published")))).first()[0]
    digests = archive.select(sha256_digest(col("url")))
    new_df = get_new_articles(
        pages, digests, last_date + timedelta(days=1) if last_date else clock.FIRST_DAY
    ).select(
        col("fetch_no").alias("item_no"),
        col("report_date").cast("string").alias("published"),
        "title",
        "url",
        "text",
        lit(True).alias("is_new"),
    )
    items = new_df.checkpoint().unionByName(archive.withColumn("is_new", lit(False)))
    numbered = with_row_number(items, [desc("is_new"), "item_no"])
    return numbered.select("place", "published", "title", "url", "text", "is_new")


def report_archive_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Prepend newly scraped articles to the JSON archive, skipping URLs it already contains.

    The original and merged archives are folders of files, each holding a JSON array of about ``ITEMS_PER_FILE`` items.
    """
    store.ensure_checkpoint_dir(spark)
    output_dir = output_dir or store.create_scratch_dir(spark)
    items = spark.read.parquet(f"{data_dir}/report_articles.parquet")
    pages = spark.read.parquet(f"{data_dir}/report_pages.parquet")

    file_bucket = pmod(xxhash64("item_no"), lit(items.count() // ITEMS_PER_FILE + 1))
    json_arrays = items.groupBy(file_bucket).agg(
        to_json(collect_list(struct(*items.columns))).alias("array")
    )
    json_arrays.select("array").write.option("maxRecordsPerFile", 1).text(
        f"{output_dir}/archive"
    )
    archive = spark.read.schema(ARCHIVE_SCHEMA).json(
        f"{output_dir}/archive", multiLine=True, encoding="UTF-8"
    )

    merged = merge_archive(archive.checkpoint(), pages)
    sorted_items = sort_array(
        collect_list(struct("place", "published", "title", "url", "text"))
    )
    (
        merged.groupBy(floor((col("place") - 1) / ITEMS_PER_FILE))
        .agg(to_json(sorted_items, {"ignoreNullFields": "false"}).alias("array"))
        .select("array")
        .write.option("maxRecordsPerFile", 1)
        .text(f"{output_dir}/merged_archive")
    )
    added_count, total_count = merged.agg(count_if("is_new"), F.count("*")).first()
    log.info(
        "Report archive: %d articles added, %d in total.", added_count, total_count
    )
    return merged


def report_store_update(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Seed the article store from the archive, then append scraped articles with new URLs.

    Pages dated on or after the archive's latest date are accepted however late they arrive. The store is append-only.
    """
    store.ensure_checkpoint_dir(spark)
    store_dir = store_dir or store.create_scratch_dir(spark)
    archive = spark.read.parquet(f"{data_dir}/report_articles.parquet")
    pages_path = f"{data_dir}/report_pages.parquet"

    table = f"{store_dir}/reports"
    quarter = trunc("report_date", "quarter").alias("period")
    if not store.read_manifest(spark, table)["version"]:
        first_per_url = (
            archive.withColumn("report_date", parse_publication_date(col("published")))
            .dropna(subset=["report_date", "title", "url", "text"])
            .groupBy("url")
            .agg(
                min_by(
                    struct("item_no", "report_date", "title", "text"), "item_no"
                ).alias("first")
            )
            .select("url", "first.*")
        )
        seed = with_row_number(first_per_url, ["item_no"]).select(
            "url",
            col("place").alias("article_id"),
            "report_date",
            "title",
            "text",
            quarter,
        )
        count, last_date = seed.agg(F.count("*"), F.max("report_date")).first()
        metadata = {"last_id": count, "pages_since": str(last_date or clock.FIRST_DAY)}
        with store.new_version(spark, table, notes=metadata) as folder:
            seed.hint("rebalance", "period").write.options(
                **STORE_WRITE_OPTIONS
            ).partitionBy("period").parquet(folder)

    metadata = store.read_manifest(spark, table)["notes"]
    for batch_df, progress in iter_pending_increments(
        spark, pages_path, "fetch_no", table, count=1
    ):
        index = DigestIndex(spark, table, ARTICLE_SCHEMA, col("url"))
        new_articles = get_new_articles(
            batch_df, index.entries, date.fromisoformat(metadata["pages_since"])
        )
        inserts_df = with_row_number(new_articles, ["fetch_no"]).select(
            "url",
            (col("place") + metadata["last_id"]).alias("article_id"),
            "report_date",
            "title",
            "text",
            quarter,
        )
        count = inserts_df.count()
        metadata |= (
            progress
            | index.notes_with(inserts_df, count)
            | {"last_id": metadata["last_id"] + count}
        )
        store.append(inserts_df, table, ARTICLE_SCHEMA, metadata, **STORE_WRITE_OPTIONS)
    return store.read_current(spark, table, ARTICLE_SCHEMA).drop("period")


# Profiles


def report_short_listing(
    spark: SparkSession, data_dir: str, below: int = 1500
) -> DataFrame:
    """List unusually short reports for manual review, shortest first."""
    store.ensure_checkpoint_dir(spark)
    short_reports = (
        spark.read.parquet(f"{data_dir}/report_articles.parquet")
        .withColumns(
            {
                "report_date": parse_publication_date(col("published")),
                "text_length": length("text"),
            }
        )
        .where((col("report_date") >= clock.FIRST_DAY) & (col("text_length") < below))
        .select("item_no", "url", "report_date", "text_length")
        .checkpoint()
    )
    return with_row_number(short_reports, ["text_length", "item_no"])


def report_calendar_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports by year, month and weekday, and flag months above the 90th percentile."""
    weekday_counts = array(
        *[count_if(F.weekday("report_date") == weekday) for weekday in range(7)]
    )
    return (
        spark.read.parquet(f"{data_dir}/report_articles.parquet")
        .withColumn("report_date", parse_publication_date(col("published")))
        .where(col("report_date") >= clock.FIRST_DAY)
        .groupBy(year("report_date").alias("year"), month("report_date").alias("month"))
        .agg(
            F.count("*").alias("article_count"), weekday_counts.alias("weekday_counts")
        )
        .withColumn(
            "threshold", percentile("article_count", 0.9).over(Window.partitionBy())
        )
        .withColumn("is_spike", col("article_count") > col("threshold"))
    )


def report_length_histogram(
    spark: SparkSession, data_dir: str, bins: int = 30
) -> DataFrame:
    """Compute a histogram of report lengths in characters."""
    store.ensure_checkpoint_dir(spark)
    archive = spark.read.parquet(f"{data_dir}/report_articles.parquet")
    reports_in_range = archive.where(
        parse_publication_date(col("published")) >= clock.FIRST_DAY
    )
    return histogram(reports_in_range, length("text"), bins)


JOBS = [
    report_page_extract,
    report_link_extract,
    report_archive_merge,
    report_store_update,
    report_short_listing,
    report_calendar_volume,
    report_length_histogram,
]
