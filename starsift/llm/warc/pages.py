"""Archive web pages as WARC records with payload deduplication."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    convert_timezone,
    count,
    date_format,
    length,
    lit,
    localtimestamp,
    md5,
    regexp_replace,
    sha1,
    sha2,
    struct,
    substr,
    unhex,
    when,
)

from starsift.llm.texts import to_utf8
from starsift.llm.warc.source import read_warc, write_warc
from starsift.operators.scaling import SALT, with_salt
from starsift.sources.scratch import materialize

# Standard WARC profile URI for a revisit whose payload is identical to another record's.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_HTTP_HEAD = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
_DIGEST_PREFIX = "sha1:"


def archive_pages(
    pages: DataFrame,
    path: str,
    *,
    min_revisit_bytes: int = 1000,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    **options,
) -> None:
    """Write one WARC record per row, with the UTF-8 encoded HTML as its payload.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is
    written as a response, and the others as revisits that refer to it. Smaller payloads are always
    stored.

    Null HTML becomes an empty payload, and a null URL becomes ``about:blank``. Rows with a null id
    are always written as responses, as are exact duplicates of a response's row. Empty input
    produces an empty directory. Other columns are ignored.
    """
    df = pages.select(
        col(id_col).cast("long").alias("page_id"),
        coalesce(col(url_col), lit("about:blank")).alias("url"),
        to_utf8(html_col).alias("payload"),
    )
    payload_size = length("payload")
    # Use SHA-256 as the deduplication key, since SHA-1 is vulnerable to collision attacks.
    df = with_salt(df.withColumn("content_key", unhex(sha2("payload", 256))), "page_id")
    revisit_targets = materialize(
        _find_revisit_targets(df.filter(payload_size >= min_revisit_bytes)),
        "repeated-payloads",
    )
    is_revisit = col("page_id") < col("original.page_id")
    records = df.join(revisit_targets, ["content_key", SALT], "left").select(
        when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id(col("page_id"), col("url")).alias("record_id"),
        _utc_now().alias("date"),
        col("url").alias("target_uri"),
        lit("application/http; msgtype=response").alias("content_type"),
        concat(lit(_DIGEST_PREFIX), sha1("payload")).alias("payload_digest"),
        "page_id",
        payload_size.alias("payload_length"),
        *(
            when(is_revisit, value).alias(name)
            for name, value in _revisit_headers().items()
        ),
        concat(lit(_HTTP_HEAD), payload_size.cast("string")).alias("http_head"),
        when(is_revisit, None).otherwise(col("payload")).alias("payload"),
    )
    write_warc(records, path, **options)


def list_archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """List the records written by ``archive_pages`` as ``page_id``, ``payload_bytes``,
    ``payload_digest``, ``record_type``, ``refers_to`` (a revisit's target page id) and ``url``.

    A response's size and SHA-1 are computed from its stored payload. A revisit has no payload, so
    only its headers are read.
    """

    def read_records(
        record_type: str, extra_fields: str, size: Column, digest: Column
    ) -> DataFrame:
        common_fields = "record_type string, target_uri string, page_id string, refers_to_page_id string"
        records = read_warc(
            spark,
            path,
            f"{common_fields}, {extra_fields}",
            where=col("record_type") == record_type,
        )
        return records.select(
            col("page_id").cast("long"),
            size.cast("long").alias("payload_bytes"),
            digest.alias("payload_digest"),
            "record_type",
            col("refers_to_page_id").cast("long").alias("refers_to"),
            col("target_uri").alias("url"),
        )

    header_digest = substr("payload_digest", lit(len(_DIGEST_PREFIX) + 1))
    header_fields = "payload_length string, payload_digest string"
    responses = read_records(
        "response", "payload binary", length("payload"), sha1("payload")
    )
    return responses.union(
        read_records("revisit", header_fields, col("payload_length"), header_digest)
    )


def _find_revisit_targets(df: DataFrame) -> DataFrame:
    """Return the canonical page of each duplicated payload, one row per content key and salt."""
    payload_window = Window.partitionBy("content_key")
    return (
        df.groupBy("content_key", SALT)
        .agg(
            F.max(struct("page_id", "url")).alias("original"), count("*").alias("pages")
        )
        .withColumns(
            {
                "original": F.max("original").over(payload_window),
                "pages": F.sum("pages").over(payload_window),
            }
        )
        .filter("pages > 1")
        .drop("pages")
    )


def _revisit_headers() -> dict[str, Column]:
    page_id = col("original.page_id")
    url = col("original.url")
    return {
        "warc_profile": lit(IDENTICAL_PAYLOAD_PROFILE),
        "refers_to": _record_id(page_id, url),
        "warc_refers_to_target_uri": url,
        "refers_to_page_id": page_id,
    }


def _record_id(page_id: Column, url: Column) -> Column:
    """Build a name-based UUID, so a revisit can derive its response's id without a lookup."""
    digest = md5(concat_ws(" ", page_id, url, F.hex("content_key")))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _utc_now() -> Column:
    utc_timestamp = convert_timezone(None, lit("UTC"), localtimestamp())
    return date_format(utc_timestamp, "yyyy-MM-dd'T'HH:mm:ss'Z'")
